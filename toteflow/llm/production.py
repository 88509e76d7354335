"""Configuration shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from toteflow.llm.bpe import Vocabulary
from toteflow.llm.labels import is_held_out
from toteflow.llm.mixing import MixtureConfig
from toteflow.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Sources for each curated domain. All other sources map to "web".
DOMAIN_SOURCES = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7"],
    "science": ["src8", "src9"],
}

MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 45, "books": 25, "news": 15, "science": 15},
        "lang": {"en": 50, "de": 17, "fr": 17, "es": 16},
        "source": {"src0": 6},
    },
    max_epochs=2,
)


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {TOKENIZER_FILE}, or name it in TOKENIZER_DIR."
        )
    return Vocabulary.from_file(Path(tokenizer_dir, TOKENIZER_FILE))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from each document's source."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())
