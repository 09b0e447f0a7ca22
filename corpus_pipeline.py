"""Clean a corpus for training a language model, in five stages.

``STAGES`` names the stages in order. Each is a function of the session, the
documents that the stage before kept, and the folder with the tables
``labels`` and ``benchmark``. The first four return documents with the columns they
got; the last returns where each piece of a document stands in the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutriseg.llm.decontamination import drop_leaks
from nutriseg.llm.jaccard_join import drop_similar
from nutriseg.llm.packing import pack_documents
from nutriseg.llm.quality import drop_poor
from nutriseg.llm.toxicity import drop_toxic
from nutriseg.session import materialize
from nutriseg.sources.tables import read_table

STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name)
    return docs
