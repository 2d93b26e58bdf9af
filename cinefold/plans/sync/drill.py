"""Recovery drill: inject a failure into the sync to verify that a restart recovers from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import timestamp_literal
from cinefold.operators.joins import union_all
from cinefold.plans.documents.collections import COLLECTIONS, Collection
from cinefold.plans.sync.index import SearchIndex
from cinefold.plans.sync.run import get_pending_ids, run_sync
from cinefold.plans.sync.state import SyncState
from cinefold.storage.location import Location


class InjectedFailure(RuntimeError):
    """Raised by the drill to interrupt a sync run."""


def run_sync_and_report(
    catalog: Catalog, base_dir: Location, fail_before: Sequence[Collection] = ()
) -> DataFrame:
    """Run the sync using the state and index in `base_dir`, then report on their contents.

    The run fails before writing any collection in `fail_before`. The report has one row per
    `index_name`, with `succeeded`, `due`, `stored` and `watermark`.
    """

    def inject_failure(collection: Collection) -> None:
        if collection in fail_before:
            raise InjectedFailure(f"stopped before {collection.name}")

    state = SyncState(base_dir / "state")
    initial_watermarks = state.load()
    try:
        run_sync(
            catalog, SearchIndex(base_dir / "index"), state, before_each=inject_failure
        )
        succeeded = True
    except InjectedFailure:
        succeeded = False
    documents = SearchIndex(base_dir / "index").documents()

    def build_report(collection: Collection) -> DataFrame:
        stored_ids = documents.filter(F.col("index_name") == collection.name).select(
            "doc_id"
        )
        return union_all(
            [get_pending_ids(catalog, collection, initial_watermarks), stored_ids]
        ).select(
            F.lit(collection.name).alias("index_name"),
            F.lit(succeeded).alias("succeeded"),
            F.count("id").alias("due"),
            F.count("doc_id").alias("stored"),
        )

    return union_all(map(build_report, COLLECTIONS)).withColumn(
        "watermark", timestamp_literal(state.position())
    )
