"""Settings and helpers shared by the built-in corpus queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.errors import MissingInputError
from lodgelens.llm import bpe, mixing, toxicity
from lodgelens.llm.token_counts import UnigramVocabulary
from lodgelens.sources.tables import read_table_as_stored

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

HOLDOUT_MODULUS = 5
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2


def is_held_out() -> Column:
    """Flag the 20% of documents held out for evaluation, selected by a checksum of `doc_id`."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the `labels` table in `data_dir`, excluding the holdout set."""
    return toxicity.fit(
        docs,
        read_table_as_stored(docs.sparkSession, data_dir, "labels").filter(
            ~is_held_out()
        ),
    )


def plan_training_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 150% of total `size`, cyclic source weights 3, 1, 2 and at most 2x upsampling."""
    return mixing.plan_mix(
        doc_sizes,
        mixing.make_cyclic_weights(MIX_WEIGHTS),
        MIX_BUDGET_SHARE,
        MIX_MAX_REPEATS,
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and SHA-256 digests of the decimal token ids and of the decoded bytes."""
    vocabulary = bpe.BytePairVocabulary.from_rank_file(
        resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode(docs, vocabulary, round_trip=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )


def load_unigram_vocabulary(tokenizer_dir: str | None = None) -> UnigramVocabulary:
    """Load the SentencePiece pieces and scores used for token counting."""
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)
