"""The command-line pass writes indexes, cursors and a compacted base into a store."""

import os

from marquee.cli import main
from marquee.sinks.store import SyncStore


def test_cli_pass_with_compaction(spark, sf0001, scratch):
    store_dir = os.path.join(scratch, "cli-store")
    main(["--base-dir", sf0001, "--store", store_dir, "--compact"])
    store = SyncStore(spark, store_dir)
    for c in ("movies", "genres", "persons"):
        table = store.index_table(c)
        assert len(table._live_commits()) == 1  # compacted into one base
        assert table.read().count() > 0
    state = {r["state_key"] for r in store.read_state().collect()}
    assert "movie_film_work_since" in state and "movies_since_v1" in state
