"""Batch jobs that write their results, with a command line.

Every job reads one export folder (or a written snapshot plus delta
folders), writes its output with ``mode('overwrite')`` keyed by record or
company id, and so can be rerun after a failure with the same result.

    python -m entlens.plans.jobs clean-layer  --input EXPORT --output OUT
    python -m entlens.plans.jobs profiles     --input EXPORT --output OUT
    python -m entlens.plans.jobs search-docs  --input EXPORT --output OUT
    python -m entlens.plans.jobs coverage     --input EXPORT --output OUT
    python -m entlens.plans.jobs similar      --input EXPORT --output OUT [--threshold 80] [--top 300]
    python -m entlens.plans.jobs incremental  --input EXPORT --snapshot CURRENT --output NEW --dates D1,D2
    python -m entlens.plans.jobs search-index --input EXPORT --output INDEX
    python -m entlens.plans.jobs search-update --input EXPORT --output INDEX
    python -m entlens.plans.jobs bundles      --input EXPORT --output OUT
    python -m entlens.plans.jobs tagging      --input EXPORT --output OUT
    python -m entlens.plans.jobs upserts      --input EXPORT --output OUT --version NAME
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.operators import similarity as R
from entlens.plans import daily as D
from entlens.plans import profile as P
from entlens.plans import queries as Q
from entlens.plans.clean_layer import build_clean_layer
from entlens.session import checkpoint_root
from entlens.sources import io as S, versions as V
from entlens.sources.tables import read_table
from entlens.streaming.profile_upserts import combine_states, fold_rows, snapshot_of


def run_clean_layer(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Clean layer under ``out/clean`` (by tbl, dt) and quarantine under
    ``out/quarantine`` (by reason)."""
    return build_clean_layer(spark, root, f"{out}/clean", f"{out}/quarantine")


def run_profiles(spark: SparkSession, root: str, out: str) -> str:
    """One profile row per company, as Parquet."""
    P.build_profiles(spark, root).write.mode("overwrite").parquet(out)
    return out


def run_search_docs(spark: SparkSession, root: str, out: str) -> str:
    """Search documents by index, keyed by record id, replacing earlier runs."""
    S.write_search_docs(Q.full_search_export(spark, root), out)
    return out


def run_coverage(spark: SparkSession, root: str, out: str) -> str:
    """Coverage rows keyed by company."""
    S.write_coverage(Q.coverage_count_job(spark, root), out)
    return out


def run_similar(spark: SparkSession, root: str, out: str, threshold: float = R.DEFAULT_THRESHOLD,
                top: int = R.DEFAULT_TOP_K) -> str:
    """Neighbour lists keyed by company; the score threshold is an argument."""
    S.write_similar(Q.similar_companies_job(spark, root, threshold=threshold, k=top), out)
    return out


def snapshot_columns() -> list[str]:
    return list(P.MERGED_COLUMNS)


# Folder inside a snapshot, which readers of the snapshot do not see, for the merge state of all deltas so far.
STATE = "_state"


def _write_snapshot(state: DataFrame, out: str) -> str:
    checkpoint_root(state.sparkSession)
    state = state.checkpoint()
    fields = [c for c in snapshot_columns() if c != "entId"]
    snapshot_of(state, fields).select(*snapshot_columns()).write.mode("overwrite").parquet(out)
    state.write.mode("overwrite").parquet(f"{out}/{STATE}")
    return out


def run_incremental(spark: SparkSession, root: str, snapshot: str, out: str, dates: Sequence[str]) -> str:
    """Apply the master rows of the delta folders ``dates`` to the company
    snapshot at ``snapshot`` and write a new snapshot at ``out``.

    Only the delta folders are read from the exports (the folder filter
    reaches the scan); the current snapshot is read, never changed, and
    ``out`` must differ from it.  Every snapshot carries, per field, the best
    delta version so far, so folders applied one after the other give the same
    snapshot as folders applied together, and a rerun rewrites the same one.
    """
    if out.rstrip("/") == snapshot.rstrip("/"):
        raise ValueError("write the new snapshot to a new folder")
    fields = [c for c in snapshot_columns() if c != "entId"]
    delta = fold_rows(read_table(spark, root, "ent", list(dates)), fields, P.FULL_DT)
    return _write_snapshot(combine_states(spark.read.parquet(f"{snapshot}/{STATE}"), delta, fields), out)


def initial_snapshot(spark: SparkSession, root: str, out: str, full_dt: str = P.FULL_DT) -> str:
    """The first company snapshot, from the full export folder."""
    fields = [c for c in snapshot_columns() if c != "entId"]
    return _write_snapshot(fold_rows(read_table(spark, root, "ent", [full_dt]), fields, full_dt), out)


def run_search_index(spark: SparkSession, root: str, out: str) -> str:
    """All search documents, in an index that :func:`run_search_update` can change in part."""
    V.write_index(Q.full_search_export(spark, root), out)
    return out


def run_search_update(spark: SparkSession, root: str, index: str) -> int:
    """Bring a written index up to date with the delta folders; returns how many documents differed."""
    listed = D.search_index_update_job(spark, root).select("index", "id")
    return V.update_index(Q.full_search_export(spark, root).join(listed, ["index", "id"], "left_semi"), index)


def run_bundle_parts(spark: SparkSession, root: str, out: str) -> str:
    """Company bundles as JSON lines, in parts of bounded size."""
    S.write_bundles(D.bundle_parts_job(spark, root), out)
    return out


def run_upserts(spark: SparkSession, root: str, out: str, version: str) -> str:
    """New versions of the child collections after the delta folders: merged by record id, and by business key."""
    V.write_version(D.record_upsert_job(spark, root), f"{out}/by-id", version, by=["tbl"])
    V.write_version(D.record_upsert_rejects(spark, root), f"{out}/rejects", version, by=["tbl"])
    V.write_version(D.collection_upsert_job(spark, root), f"{out}/by-key", version, by=["tbl"])
    return out


def run_tagging(spark: SparkSession, root: str, out: str) -> str:
    """Certificate rows as tagged lines by collection and date."""
    S.write_tagged(Q.tag_export_lines(spark, root), out)
    return out


def read_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    from entlens.session import build_session

    ap = argparse.ArgumentParser(prog="entlens.plans.jobs")
    ap.add_argument("job", choices=["clean-layer", "profiles", "search-docs", "coverage", "similar", "incremental", "first-snapshot",
                                    "search-index", "search-update", "bundles", "tagging", "upserts"])
    ap.add_argument("--input", required=True, help="export folder with the Parquet tables")
    ap.add_argument("--output", required=True)
    ap.add_argument("--snapshot", help="current company snapshot (incremental)")
    ap.add_argument("--dates", default=",".join(P.DELTA_DTS), help="delta folders, comma separated (incremental)")
    ap.add_argument("--version", default=P.DELTA_DTS[-1], help="name of the new version (upserts)")
    ap.add_argument("--threshold", type=float, default=R.DEFAULT_THRESHOLD)
    ap.add_argument("--top", type=int, default=R.DEFAULT_TOP_K)
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "clean-layer":
        run_clean_layer(spark, args.input, args.output)
    elif args.job == "profiles":
        run_profiles(spark, args.input, args.output)
    elif args.job == "search-docs":
        run_search_docs(spark, args.input, args.output)
    elif args.job == "coverage":
        run_coverage(spark, args.input, args.output)
    elif args.job == "similar":
        run_similar(spark, args.input, args.output, args.threshold, args.top)
    elif args.job == "first-snapshot":
        initial_snapshot(spark, args.input, args.output)
    elif args.job == "upserts":
        run_upserts(spark, args.input, args.output, args.version)
    elif args.job != "incremental":
        run = {"search-index": run_search_index, "search-update": run_search_update, "bundles": run_bundle_parts, "tagging": run_tagging}
        run[args.job](spark, args.input, args.output)
    else:
        if not args.snapshot:
            ap.error("--snapshot is required for incremental")
        run_incremental(spark, args.input, args.snapshot, args.output, [d for d in args.dates.split(",") if d])


if __name__ == "__main__":
    main()
