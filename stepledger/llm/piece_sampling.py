"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding.

The model file is read on the driver, and its lookup tables (a few megabytes regardless of corpus size)
are shipped to the executors. Rows are processed independently, so there is no shuffle.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.llm.batches import add_arrow_columns, to_list_array
from stepledger.llm.piece_lattice import PieceVocabulary
from stepledger.llm.words import lengths_to_bounds

# Larger slices reuse more word lattices, but need about 60x their size in memory.
_SLICE_BYTES = 2**20


class PieceSampler:
    """Encodes and decodes with a SentencePiece model that has byte fallback.

    An ``alpha`` of 0 samples segmentations uniformly; higher values favour the most likely one.
    Texts are not normalised. Following SentencePiece, encoding adds one leading space and decoding strips it.
    """

    def __init__(self, model_file: str, alpha: float = 0.2):
        if not 0 <= alpha <= 10:
            raise ValueError("alpha must lie between 0 and 10")
        self.vocabulary = PieceVocabulary(model_file, alpha)

    def encode(
        self, docs: DataFrame, key: Column | str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add ``piece_ids``, a segmentation of ``text`` sampled from the lattice, and its length ``n_pieces``.

        Sampling depends only on the text, ``key`` and ``seed``, so task retries and duplicate rows produce the
        same ids. Null is a valid key. Out-of-vocabulary characters and the model's own space marker use byte
        fallback; control strings are treated as ordinary text.

        All rows are returned. Null text gives null ids and empty text an empty array, both with ``n_pieces`` 0.
        Texts are never truncated. Other columns pass through, unless they share a name with an output column.
        """
        vocabulary = self.vocabulary

        def encode_batch(texts: pa.Array, seeds: pa.Array) -> dict:
            ids, bounds = vocabulary.sample(texts, seeds.to_numpy())
            return {
                "piece_ids": to_list_array(ids, bounds, texts.is_null()),
                "n_pieces": bounds[1:] - bounds[:-1],
            }

        inputs = F.col("text").cast("binary"), F.xxhash64(F.lit(seed), key)
        return add_arrow_columns(
            docs,
            "piece_ids ARRAY<INT>, n_pieces BIGINT",
            encode_batch,
            *inputs,
            slice_size=_SLICE_BYTES,
        )

    def decode(self, df: DataFrame, output: str = "text") -> DataFrame:
        """Add or replace the column ``output`` with the text decoded from ``piece_ids``.

        A null array decodes to null. Control, unknown, null and out-of-range ids are skipped, and invalid UTF-8
        is replaced with U+FFFD; neither happens for ids produced by ``encode``.
        """
        vocabulary = self.vocabulary

        def decode_batch(id_lists: pa.Array) -> dict:
            bounds = lengths_to_bounds(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            texts = vocabulary.spell(
                id_lists.flatten().fill_null(-1).to_numpy(), bounds
            )
            return {output: pc.if_else(id_lists.is_valid(), texts, None)}

        decoded_df = add_arrow_columns(
            df, f"`{output}` BINARY", decode_batch, F.col("piece_ids")
        )
        return decoded_df.withColumn(
            output, F.make_valid_utf8(F.col(output).cast("string"))
        )
