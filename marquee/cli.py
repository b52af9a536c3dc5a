"""Run one catalogue sync pass from the command line.

    python -m marquee.cli --base-dir /data/catalog --store /shared/marquee/store

The store keeps the index tables, the saved cursors and the quarantine between
passes; an empty store starts from the source folder's ``index_log`` and
``sync_state`` tables when they exist, else as a first load.
"""

from __future__ import annotations

import argparse
import uuid

from marquee.plans.sync import COLLECTIONS, run_pass
from marquee.session import build_session
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import path_exists
from marquee.sources.catalog import read_catalog, read_table, table_path
from marquee.sources.jdbc import read_catalog_jdbc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--base-dir", required=True, help="folder of the source tables (and of index_log, sync_state)")
    parser.add_argument("--jdbc-url", help="read the five catalogue tables from this database instead")
    parser.add_argument("--jdbc-schema", help="database schema of the catalogue tables")
    parser.add_argument("--store", required=True, help="folder of the sync store (shared storage)")
    parser.add_argument("--collections", nargs="*", default=COLLECTIONS, choices=COLLECTIONS)
    parser.add_argument("--full", action="store_true", help="first load: epoch cursors, empty indexes")
    parser.add_argument("--compact", action="store_true", help="after the pass, fold each index's commits into a base")
    args = parser.parse_args(argv)

    spark = build_session(app_name="marquee-sync")
    initial = {}
    for name, key in (("index_log", "initial_log"), ("sync_state", "initial_state")):
        if path_exists(spark, table_path(args.base_dir, name)):
            initial[key] = read_table(spark, args.base_dir, name)
    store = SyncStore(spark, args.store, **initial)
    if args.jdbc_url:
        stage = f"{args.store.rstrip('/')}/staged/{uuid.uuid4().hex}"
        cat = read_catalog_jdbc(spark, args.jdbc_url, schema_name=args.jdbc_schema, stage_dir=stage)
    else:
        cat = read_catalog(spark, args.base_dir)
    result = run_pass(spark, cat, store, args.collections, full=args.full)
    if args.compact:
        for collection in args.collections:
            store.index_table(collection).compact()
    print(f"pass {result.pass_id} done for {', '.join(args.collections)}")


if __name__ == "__main__":
    main()
