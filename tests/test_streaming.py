"""Tests that streams match batch results across out-of-order input, multiple micro-batches and restarts."""

import os
import time
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallytrace.plans.fast_votes_sql import FAST_VOTE_REPORT
from tallytrace.plans.registry import ZONE_REGISTRY_COLUMNS
from tallytrace.plans.votes_sql import VOTE_DURATIONS
from tallytrace.streaming import arrivals, ingest
from tallytrace.streaming import catalog as streams
from tallytrace.vocabulary import COUNTED_MESSAGE, ENABLED_MESSAGE, WAITING_MESSAGE
from tests import by_hand, made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.costs import sum_stage_metric
from tests.made_up import timestamp_at, make_log_rows, make_voter_entries


class StreamHarness:
    """Test harness that adds files to an input directory and restarts a stream for each batch."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self.data_dir = folder / "data"
        self.output_dir = folder / "output"

    def land(self, table_name: str, rows) -> None:
        table_dir = self.data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            made_up.create_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def job(self, stream):
        return stream(self._spark, str(self.data_dir), str(self.output_dir))

    def forget_that_the_last_batch_finished(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.output_dir / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def replay(self, stream, source_dir: str, table_name: str):
        rows = [tuple(row.values()) for row in by_hand.table(source_dir, table_name)]
        for batch_index in range(3):
            self.land(table_name, rows[batch_index::3])
            self.job(stream).catch_up()
            if batch_index == 1:
                self.forget_that_the_last_batch_finished()
        return self.job(stream).catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def read_vote_counted_lines(data_dir: str) -> list[dict]:
    return [
        line
        for line in by_hand.table(data_dir, "log_lines")
        if line["mensagem"] == COUNTED_MESSAGE
    ]


def test_fast_vote_report(feed, odd_dir, tiny_blocks):
    assert_matches_sql(
        feed.replay(streams.fast_vote_report, odd_dir, "log_lines"),
        FAST_VOTE_REPORT,
        odd_dir,
    )


def test_late_event_retracts_pair_across_hour_boundary(feed):
    feed.land("log_lines", make_log_rows(1, *make_voter_entries(10, gap=4, first=3589)))
    assert_rows_equal(feed.job(streams.fast_vote_report).catch_up(), [(7, 4, 10)])
    feed.land("log_lines", make_log_rows(2, (3601, ENABLED_MESSAGE)))
    assert feed.job(streams.fast_vote_report).catch_up().isEmpty()
    feed.land("log_lines", make_log_rows(3, (7199, ENABLED_MESSAGE)))
    feed.job(streams.fast_vote_report).catch_up()
    feed.land("log_lines", make_log_rows(4, (7203, COUNTED_MESSAGE)))
    assert_rows_equal(feed.job(streams.fast_vote_report).catch_up(), [(7, 4, 10)])


def test_vote_durations(feed, odd_dir, tiny_blocks):
    reference_sql = f"SELECT * EXCLUDE (total_sec) FROM ({VOTE_DURATIONS})"
    assert_matches_sql(
        feed.replay(streams.vote_durations, odd_dir, "log_lines"),
        reference_sql,
        odd_dir,
    )


def test_batch_reads_only_prior_batches_with_matching_file_id(feed):
    first_log = make_log_rows(1, (0, WAITING_MESSAGE), (5, COUNTED_MESSAGE))
    second_log = make_log_rows(2, (0, WAITING_MESSAGE), (7, COUNTED_MESSAGE))
    for batch_rows in (first_log, second_log[:1]):
        feed.land("log_lines", batch_rows)
        feed.job(streams.vote_durations).catch_up()
    # Corrupt the first batch's files so that any batch that rereads them fails.
    for batch_file in feed.output_dir.glob("lines/rows/version=0/*.parquet"):
        batch_file.write_bytes(b"not Parquet")
    feed.land("log_lines", second_log[1:])
    assert_rows_equal(
        feed.job(streams.vote_durations).catch_up().select("file_id", "tempo_seg"),
        [(1, 5), (2, 7)],
    )


@pytest.mark.parametrize(
    "stream, table, rows_per_log",
    [
        (streams.fast_vote_report, "counts", 1),
        (streams.vote_durations, "votes", 10),
        (streams.voting_bursts, "bursts", 1),
    ],
)
def test_batch_writes_only_changed_rows(spark, feed, stream, table, rows_per_log):
    for machine_ids in ([1, 2, 3], [4]):
        feed.land(
            "log_lines",
            [
                line
                for machine_id in machine_ids
                for line in make_log_rows(
                    machine_id, *make_voter_entries(10, gap=3), machine=str(machine_id)
                )
            ],
        )
        result_df = feed.job(stream).catch_up()
    assert result_df.count() == 4 * rows_per_log
    assert (
        spark.read.parquet(f"{feed.output_dir}/{table}/version=1").count()
        == rows_per_log
    )


def test_voting_bursts(feed, odd_dir):
    votes = [
        (line["file_id"], by_hand.parse_timestamp(line["data_hora"]))
        for line in read_vote_counted_lines(odd_dir)
    ]
    bursts = []
    for file_id, event_time in sorted(vote for vote in votes if vote[1]):
        if (
            bursts
            and bursts[-1][0] == file_id
            and event_time - bursts[-1][2] <= timedelta(seconds=300)
        ):
            bursts[-1][2:] = event_time, bursts[-1][3] + 1
        else:
            bursts.append([file_id, event_time, event_time, 1])
    assert_rows_equal(feed.replay(streams.voting_bursts, odd_dir, "log_lines"), bursts)


def test_late_vote_merges_two_bursts_in_running_stream(feed):
    first_vote, late_vote, last_vote = make_log_rows(
        1, (0, COUNTED_MESSAGE), (300, COUNTED_MESSAGE), (600, COUNTED_MESSAGE)
    )
    feed.land("log_lines", [first_vote, last_vote])
    job = feed.job(streams.voting_bursts)
    assert job.catch_up().count() == 2
    feed.land("log_lines", [late_vote])
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        assert_rows_equal(job.result(), [(1, timestamp_at(0), timestamp_at(600), 3)])
    finally:
        query.stop()


def test_votes_per_window(feed, odd_dir):
    flags_by_window = defaultdict(list)
    for line in by_hand.table(odd_dir, "log_lines"):
        event_time = by_hand.parse_timestamp(line["data_hora"])
        event_flags = [
            message in (line["mensagem"] or "")
            for message in (ENABLED_MESSAGE, COUNTED_MESSAGE)
        ]
        if line["acao"] == "VOTA" and event_time and any(event_flags):
            for offset_minutes in (0, 5, 10):
                flags_by_window[
                    event_time
                    - timedelta(
                        minutes=event_time.minute % 5 + offset_minutes,
                        seconds=event_time.second,
                    )
                ].append(event_flags)
    expected = [
        (start, start + timedelta(minutes=15), *map(sum, zip(*event_flags)))
        for start, event_flags in flags_by_window.items()
    ]
    assert_rows_equal(
        feed.replay(streams.votes_per_window, odd_dir, "log_lines"), expected
    )


def test_zone_vote_counts(feed, odd_dir):
    registry_rows = by_hand.table(odd_dir, "registry_rows")
    listings_by_machine = defaultdict(list)
    for row in registry_rows:
        machine_id, *zone_key = (
            by_hand.parse_int(row[column])
            for column in ("nr_urna_esperada", "cd_municipio", "nr_zona")
        )
        if None not in (machine_id, *zone_key):
            listings_by_machine[machine_id].append(
                (timestamp_at(0) - row["issued_at"], *zone_key)
            )
    vote_times_by_zone = defaultdict(list)
    for line in read_vote_counted_lines(odd_dir):
        latest_listing = min(
            listings_by_machine[by_hand.parse_int(line["codigo_urna"])],
            default=(None,) * 3,
        )
        vote_times_by_zone[latest_listing[1:]].append(
            by_hand.parse_timestamp(line["data_hora"])
        )
    expected = [
        (*zone_key, len(vote_times), max(filter(None, vote_times), default=None))
        for zone_key, vote_times in vote_times_by_zone.items()
    ]

    feed.land("registry_rows", [tuple(row.values()) for row in registry_rows])
    assert_rows_equal(
        feed.replay(streams.zone_vote_counts, odd_dir, "log_lines"), expected
    )


def test_archive_vote_counts(feed, odd_dir):
    expected = by_hand.archive_counts(by_hand.table(odd_dir, "log_archives"))
    assert_rows_equal(
        feed.replay(streams.archive_vote_counts, odd_dir, "log_archives"), expected
    )


def test_registry_distinct(feed, odd_dir):
    expected = {
        tuple(
            (
                row[column]
                if column in ("sg_uf", "nm_municipio")
                else by_hand.parse_int(row[column])
            )
            for column in ZONE_REGISTRY_COLUMNS
        )
        for row in by_hand.table(odd_dir, "registry_rows")
    }
    assert_rows_equal(
        feed.replay(streams.registry_distinct, odd_dir, "registry_rows"), expected
    )


def test_registry_rows_are_deduplicated_before_shuffle(feed, odd_dir, capsys):
    feed.land(
        "registry_rows",
        [tuple(by_hand.table(odd_dir, "registry_rows")[0].values())] * 1000,
    )
    job = feed.job(streams.registry_distinct)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        query.explain()
    finally:
        query.stop()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]
    assert job.result().count() == 1


def test_ingests_each_log_exactly_once_regardless_of_modification_time(
    feed, odd_dir, configure
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    files = [
        (row["path"], row["content"]) for row in by_hand.table(odd_dir, "staged_files")
    ]
    made_up.write_files(feed.data_dir, files[1:])
    feed.job(streams.log_ingest).catch_up()
    feed.forget_that_the_last_batch_finished()

    made_up.write_files(feed.data_dir, files[:1])
    os.utime(feed.data_dir / files[0][0], (10**9, 10**9))
    feed.job(streams.log_ingest).catch_up()
    lines_df = feed.job(streams.log_ingest).catch_up()
    assert_rows_equal(lines_df, by_hand.iter_parsed_log_lines(files, skip_blank=True))
    version_dirs = sorted(
        path.parent.name for path in feed.output_dir.glob("lines/version=*/*.parquet")
    )
    assert version_dirs == ["version=-1", "version=0", "version=1"]
    assert_rows_equal(
        ingest.summarize_files(lines_df).filter("path LIKE '%folder%'").drop("path"),
        [(4, 1, timestamp_at(0), timestamp_at(0))],
    )


def test_resumed_ingest_defers_file_listing_until_stream_starts(spark, feed):
    made_up.write_files(
        feed.data_dir, [(f"{index}/logd.dat", b"line\n") for index in range(40)]
    )
    feed.job(streams.log_ingest).catch_up()
    made_up.write_files(feed.data_dir, [("late/logd.dat", b"line\n")])
    assert (
        sum_stage_metric(spark, "resultSize", lambda: feed.job(streams.log_ingest)) == 0
    )
    assert feed.job(streams.log_ingest).catch_up().count() == 41


def test_file_listing_ignores_data_locality_unless_configured(
    spark, tmp_path, configure
):
    def measure_listing_bytes(dir_name: str) -> int:
        landing_dir = made_up.write_files(
            tmp_path / dir_name,
            [(f"{index}/logd.dat", b"line\n") for index in range(500)],
        )
        return sum_stage_metric(
            spark,
            "resultSize",
            lambda: ingest.ingest_logs(spark, landing_dir, f"{tmp_path}/output"),
        )

    bytes_without_locality = measure_listing_bytes("a")
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality") == "false"
    configure("spark.sql.sources.ignoreDataLocality", False)
    assert bytes_without_locality < 0.9 * measure_listing_bytes("b")


def test_ingest_archives_processed_logs(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    archive_dir = tmp_path / "archive"
    for name in ("first.dat", "second.dat"):
        made_up.write_files(landing_dir, [(name, b"line\n")])
        lines_df = ingest.ingest_logs(
            spark, str(landing_dir), f"{tmp_path}/output", str(archive_dir)
        ).catch_up()
    deadline = time.monotonic() + 30
    while not list(archive_dir.rglob("first.dat")) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert [path.name for path in archive_dir.rglob("*.dat")] == ["first.dat"]
    assert_rows_equal(lines_df.select("path"), [("first.dat",), ("second.dat",)])


def test_late_row_lookup_reads_only_compacted_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "MERGE_EVERY", 2)
    rows = [(key, batch_id) for batch_id, key in enumerate([1, None, 2, 1, None, 1])]
    batches = [
        spark.sql("SELECT CAST(? AS bigint) AS key, ? AS number", list(row))
        for row in rows
    ]
    store = arrivals.IndexedBatchStore(
        batches[0],
        str(tmp_path),
        ["key"],
        lambda batch_df: batch_df.select("key").distinct(),
    )

    def add_and_verify_batch(batch_id: int) -> None:
        expected = [
            (key, row_batch_id, row_batch_id == batch_id)
            for key, row_batch_id in rows[: batch_id + 1]
            if key == rows[batch_id][0]
        ]
        assert_rows_equal(
            store.add(batches[batch_id], batch_id).select("key", "number", "is_new"),
            expected,
        )

    for batch_id in (0, 1, 2, 2, 3, 4):
        add_and_verify_batch(batch_id)
    # Corrupt the superseded index files so that any batch that still reads them fails.
    for superseded_file in (tmp_path / "index").rglob("*.parquet"):
        superseded_file.write_bytes(b"not to be read again")
    add_and_verify_batch(5)
