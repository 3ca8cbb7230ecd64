"""The history of sheets against the sheets themselves, in any order of arrival."""

import datetime as dt
import random
from collections import Counter

import pytest

from tatami.schemas import LOG_TEXT_COLUMNS
from tatami.sources.sheets import parse_sheet
from tatami.sources.store import TableStore
from tatami.streaming.sheet_history import add_exports, keep_sheet_history

HEAD = "Date,Class,Notes,Position #1,Position #2,Position #3,Move #1,Move #2,Move #3,Move #4"
COLUMNS = "file_id long, member_id long, exported_at timestamp, content string"


def made_up_exports():
    rng, files = random.Random(6), []
    for k in range(24):
        rows = [f"2024-01-0{rng.randrange(1, 5)},Open,{rng.choice(['', 'fine'])},,,,Arm Lock,,," for _ in range(rng.randrange(6))]
        content = "no sheet" if k % 9 == 4 else "\n".join([HEAD, *rows])
        files.append((100 + k, k % 3, dt.datetime(2024, 2, 1 + k // 5), content))
    return files


def check(history, files):
    """Runs that cover a file are its records, and each begins and ends where the member's files say."""
    readable = {m: sorted((f[2], f[0], f[3]) for f in files if f[1] == m and parse_sheet(f[3])[1] is None) for m in range(3)}
    covered = Counter()
    for r in history:
        order = [(at, i) for at, i, _ in readable[r.member_id]]
        first = order.index((r.valid_from, r.from_file))
        last = len(order) if r.to_file is None else order.index((r.valid_to, r.to_file))
        assert first < last
        for _, i in order[first:last]:
            covered[i, tuple(r[c] for c in LOG_TEXT_COLUMNS), r["copy"]] += 1
    want = Counter()
    for mine in readable.values():
        for _, i, content in mine:
            for record, n in Counter(map(tuple, parse_sheet(content)[0])).items():
                want.update((i, record, copy) for copy in range(1, n + 1))
    assert covered == want


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_gives_one_history(spark, scratch, seed):
    files = made_up_exports()
    arriving = files + files[:3]
    random.Random(seed).shuffle(arriving)
    store = TableStore(spark, f"{scratch}/store")
    for at in range(0, len(arriving), 9):
        add_exports(spark.createDataFrame(arriving[at:at + 9], COLUMNS), store)
    history = store.read("sheet_history").collect()
    check(history, files)
    key = [(r.member_id, *[r[c] for c in LOG_TEXT_COLUMNS], r["copy"], r.from_file) for r in history]
    assert len(set(key)) == len(key) > 20
    refused = {r.file_id for r in store.read("sheet_files").where("problem is not null").collect()}
    assert refused == {f[0] for f in files if f[3] == "no sheet"} and store.read("sheet_files").count() == len(files)


def test_stream_goes_on_where_it_stopped(spark, scratch):
    files, store = made_up_exports(), TableStore(spark, f"{scratch}/store")
    for part in (files[12:], files[:12]):
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.mode("append").parquet(f"{scratch}/exports")
        keep_sheet_history(spark.readStream.schema(COLUMNS).parquet(f"{scratch}/exports"), store, f"{scratch}/progress")
    check(store.read("sheet_history").collect(), files)
