"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve the input columns, regardless of
column names or nulls. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tablewright.cli import main
from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.queries import document_sizes, train_toxicity_from_dir
from tablewright.llm.secret_scan import redact_secrets
from tablewright.llm.toxicity import drop_toxic
from tablewright.sources.files import save
from tablewright.sources.scratch import temporary_staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified independently by its text. Null and empty texts are kept.
    """
    return drop_toxic(
        docs, train_toxicity_from_dir(read_corpus_table(spark, sf_dir), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or no id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Each row is checked independently by its text. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute ``n_chars`` if present.

    No rows are dropped, and rows with null text are unchanged.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens.

    A null or empty text uses one EOS token. Rows with identical text never share a sequence.
    """
    return pack_documents(document_sizes(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing result.

    Each stage's output is written to Parquet and read by the next stage. If ``out_dir`` is set,
    outputs are kept there, one directory per stage, with the packed documents' text in ``secrets``.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        with temporary_staging() as materialize:
            stage_df = stage_fn(spark, docs, sf_dir)
            docs = (
                materialize(stage_df)
                if out_dir is None
                else save(stage_df, f"{out_dir}/{name}")
            )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
