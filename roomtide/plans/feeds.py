"""Feed ingestion: download each source URL, then load its pet or food records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from roomtide.functions.columns import alias_columns
from roomtide.operators.shaping import union_all
from roomtide.plans.foods import load_foods
from roomtide.plans.pets import load_pets
from roomtide.schemas import FEED_SOURCES_SCHEMA, TEXT, columns
from roomtide.sources.downloads import Downloader, fetch_documents
from roomtide.storage.tables import ByLoad, Table
from roomtide.storage.warehouse import Warehouse

DOWNLOADS_TABLE = Table(
    "downloads", columns(FEED_SOURCES_SCHEMA, body=TEXT, error=TEXT), ByLoad()
)
LOADERS_BY_FORMAT = {"json": load_pets, "xml": load_foods}


def download_sources(
    sources: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    downloader: Downloader = Downloader(),
) -> DataFrame:
    """Download every source into ``downloads`` and return this load's stored rows.

    The download is skipped if it has already completed for ``load_id``.
    """
    completed_loads = warehouse.ledger(DOWNLOADS_TABLE.name)
    if completed_loads.get(load_id) is None:
        fetched = fetch_documents(
            sources.select(*FEED_SOURCES_SCHEMA.names), "url", downloader
        )
        warehouse[DOWNLOADS_TABLE].append(fetched, load_id)
        completed_loads.put(load_id, {})
    return warehouse[DOWNLOADS_TABLE].read(load_id=load_id)


def download_and_load(
    sources: DataFrame,
    warehouse: Warehouse,
    loaded_at: datetime,
    load_id: str,
    downloader: Downloader = Downloader(),
) -> DataFrame:
    """Download each source, append its records to ``pets`` or ``foods``, and return its outcome.

    ``outcome`` is ``download_failed``, ``rejected`` or ``loaded``, and ``n_rows`` counts the rows
    written by this load, excluding quarantined rows.
    """
    downloads = download_sources(sources, warehouse, load_id, downloader)
    successful_downloads = downloads.filter(col("error").isNull())

    audit_dfs = []
    for doc_format, loader in LOADERS_BY_FORMAT.items():
        loader(
            successful_downloads.filter(col("doc_format") == doc_format),
            warehouse,
            loaded_at,
            load_id,
        )
        for table in (*loader.tables.values(), loader.quarantine):
            written = warehouse[table].read(load_id=load_id)
            audit_dfs.append(
                written.select(
                    "source_id", lit(table != loader.quarantine).alias("kept")
                )
            )
    row_counts = (
        union_all(audit_dfs).groupBy("source_id").agg(count_if("kept").alias("n_rows"))
    )

    is_rejected = (col("n_rows") == 0) | ~col("doc_format").isin(*LOADERS_BY_FORMAT)
    outcome = (
        when(col("error").isNotNull(), "download_failed")
        .when(is_rejected, "rejected")
        .otherwise("loaded")
    )
    return downloads.join(row_counts, "source_id", "left").select(
        "source_id",
        "doc_format",
        *alias_columns(outcome=outcome, n_rows=zeroifnull("n_rows"))
    )
