"""Configuration shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import functions as F

from stepledger.llm.mixing import MixLevel, MixRecipe

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

# Documents have no domain column, so the domain is derived from the source. Unlisted sources map to web.
CURATED_SOURCES = ("src1", "src2", "src3", "src4", "src5")
FORUM_SOURCES = ("src6", "src7", "src8", "src9")


def build_training_recipe() -> MixRecipe:
    """Build a training mix sized at 80% of the corpus, upweighting curated sources and lower-resource languages."""
    source = F.col("source")
    domain = F.when(source.isin(*CURATED_SOURCES), "curated").when(
        source.isin(*FORUM_SOURCES), "forums"
    )
    levels = [
        MixLevel(
            domain.otherwise("web"), {"web": 0.5, "curated": 0.35, "forums": 0.15}
        ),
        MixLevel("lang", {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, default=0.05),
        MixLevel("source", {"src0": 4.0}),
    ]
    return MixRecipe(levels, corpus_share=0.8, max_epochs=2)
