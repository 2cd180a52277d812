"""Competition rules and key column definitions."""

from datetime import date

PLAYER_SEASON_KEY = ["player_id", "tournament_year"]
SEASON_CHART_KEY = ["tournament_year", "chart_id"]
PLAYER_CHART_KEY = ["player_id", "tournament_year", "chart_id"]
EXPORT_ID_COLUMNS = ["export_id", "player_id", "tournament_year"]

# Song points are summed over a player's top 75 charts. Reports list the top 10 plays and the top 3 per level.
MAX_COUNTING_CHARTS = 75
TOP_PLAYS = 10
TOP_PER_LEVEL = 3

# Number of ranks shown on a leaderboard.
LEADERBOARD_SIZE = 10

# Accuracy (EX) of a perfect play, in hundredths of a percent.
PERFECT_EX = 10_000

# Song-point thresholds shown on the progression plot.
MILESTONES = (75_000, 150_000, 225_000, 300_000, 375_000, 450_000, 525_000)

# Default seasons for season-over-season comparisons.
BASE_SEASON = "2023"
COMPARISON_SEASON = "2024"

# Default mid-season cutoff date for snapshots, forecasts and recommendations.
AS_OF_DATE = date(2024, 4, 18)

# Default levels to include in chart listings, by season.
HARDEST_LEVELS = {"2023": (13, 14, 15), "2024": (15,)}
