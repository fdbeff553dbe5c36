"""Archives: round trips, and recovery from damage that the tests do on purpose.

All pages are made up for the tests."""

import gzip
import io
import random
from base64 import b32encode
from hashlib import sha1

import pytest

from panelcast.llm import warc

PAGES = "page_id long, url string, html string, payload string, first long"


def pages():
    rng = random.Random(3)
    texts = [None, "", " ", "<p>Été \U0001f600\r\n\r\nWARC/1.0\r\n</p>", "a\x00b", "x" * 3_000_000, "one", "two"]
    rows = [(i, rng.choice([None, "", "http://a.example/ä b\r\nX: y"]), rng.choice(texts), "clash", 0) for i in range(100)]
    rows += [(None, None, "one", "", 0), (None, None, "alone", "", 0), (-5, None, "two", "", 0), (-5, None, "two", "", 0)]
    rng.shuffle(rows)
    return rows


def expected(rows, least):
    first = {}
    for i, _, html, *_ in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    out = []
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        low = first.get(html or "")
        other = low if len(data) >= least and low is not None and (i is None or i > low) else None
        out.append((i, len(data), b32encode(sha1(data).digest()).decode(), "response" if other is None else "revisit", other))
    return sorted(out, key=str)


@pytest.mark.parametrize("most_broadcast", [200_000, 2])
def test_pages_round_trip(spark, tmp_path, monkeypatch, most_broadcast):
    monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", most_broadcast)
    spark.createDataFrame(pages(), PAGES).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == expected(pages(), 0)


def test_short_payloads_are_written_out(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(pages(), PAGES), f"{tmp_path}/a", least_bytes=4)
    found = warc.read_archives(spark, f"{tmp_path}/a")
    assert found.where("problem is not null").isEmpty()
    kinds = [row[3] for row in expected(pages(), 4)]
    assert found.where("record_type = 'revisit'").count() == kinds.count("revisit")
    texts = {bytes(row["payload"]).decode() for row in found.where("record_type = 'response'").collect()}
    assert texts == {html or "" for _, _, html, *_ in pages()}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).isEmpty()


def members(n=12):
    rng = random.Random(8)
    return [warc.page_record(i, None, rng.randbytes(rng.choice([0, 50, 90_000])), None, "2020-01-01T00:00:00Z") for i in range(n)]


def read(data):
    found = list(warc.salvage(io.BytesIO(data)))
    ends = [0]
    for offset, length, *_ in found:
        assert offset == ends[-1]
        ends.append(offset + length)
    assert ends[-1] == len(data)
    return [int(r.record_id.removeprefix(warc.PAGE_ID)) for *_, r in found if r], [f[:2] for f in found if f[3] is None]


@pytest.mark.parametrize("plain", [False, True])
def test_damage_costs_only_the_records_it_hits(plain):
    parts = [gzip.decompress(m) if plain else m for m in members()]
    starts = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    assert read(b"".join(parts)) == (list(range(12)), [])

    # Bytes changed, lost and inserted, a cut at the end, and noise before the first record.
    changed = list(parts)
    changed[3] = parts[3][: len(parts[3]) // 2] + b"\x1f\x8b\x08" + parts[3][len(parts[3]) // 2 + 3 :]
    assert read(b"".join(changed)) == ([i for i in range(12) if i != 3], [(starts[3], len(parts[3]))])
    changed[3], changed[5] = parts[3], parts[5][:20]
    assert read(b"".join(changed)) == ([i for i in range(12) if i != 5], [(starts[5], 20)])
    changed[5] = parts[5] + b"noise WARC/1.1 noise"
    assert read(b"".join(changed)) == (list(range(12)), [(starts[6], 20)])
    assert read(b"".join(parts)[:-1]) == (list(range(11)), [(starts[11], len(parts[11]) - 1)])
    assert read(b"noise" + b"".join(parts)) == (list(range(12)), [(0, 5)])


def test_wrong_lengths_and_digests_are_found():
    one, two = (gzip.decompress(m) for m in members(2))
    for old, new in ((b"Content-Length: ", b"Content-Length: 9"), (b"\r\nContent-Length: ", b"\r\nContent-Size: "), (b"HTTP/1.1 200", b"HTTP/1.1 300")):
        broken = one.replace(old, new, 1)
        assert read(broken + two) == ([1], [(0, len(broken))])
        packed = gzip.compress(broken)
        assert read(packed + gzip.compress(two)) == ([1], [(0, len(packed))])


def test_members_of_several_records_and_long_gaps():
    parts = [gzip.decompress(m) for m in members()]
    assert [r.record_id for *_, r in warc.salvage(io.BytesIO(gzip.compress(b"".join(parts))))] == [f"{warc.PAGE_ID}{i}" for i in range(12)]
    noise = random.Random(1).randbytes(3 * warc.READ_BYTES)
    for shift in range(12):
        gap = noise[: warc.READ_BYTES - shift]
        assert read(gap + parts[0]) == ([0], [(0, len(gap))])
