"""DataFrame transformations that process any number of players and seasons at once.

Common inputs:

* ``scores``: one row per attempt, as returned by ``cleaning.clean_scores``, with ``ex`` in percent
  and a ``score_date``. The data may be heavily skewed towards one player or chart.
* ``best_scores``: the same schema, holding the site's record of a player's best attempt on a chart.
* ``charts``: chart attributes keyed by season and ``chart_id``. Exact duplicates are allowed.
* ``exports``: uploads as returned by ``sources.export_json.parse_exports``.

Operators are lazy, except for the few that reuse an intermediate result and ``materialize`` it.
"""
