"""The shared first steps of every job: read the log and the catalog, and stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import cleaning, modeling
from cohortkit.operators.spread import tasks_for
from cohortkit.sources import catalog as catalog_source
from cohortkit.sources import tables
from cohortkit.sources.catalog import EventVocabulary


def vocabulary(spark: SparkSession, root: str) -> EventVocabulary:
    """Event names and roles from the catalog table of ``root``."""
    return catalog_source.vocabulary(tables.event_catalog(spark, root))


def tasks(spark: SparkSession, root: str) -> int:
    """Tasks among which to deal the events of ``root``."""
    return tasks_for(tables.event_log(spark, root))


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, EventVocabulary]:
    """Staged events of ``root`` and the vocabulary that cleaned them."""
    vocab = vocabulary(spark, root)
    return cleaning.clean_events(tables.event_log(spark, root), vocab.known), vocab


def fact(spark: SparkSession, root: str) -> tuple[DataFrame, EventVocabulary]:
    """The event fact of ``root`` (the staged events unchanged)."""
    stg, vocab = staged(spark, root)
    return modeling.fact_events(stg), vocab
