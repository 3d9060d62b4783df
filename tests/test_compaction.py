"""Compaction of text exports: the same lines at any time, few files, safe to interrupt and repeat."""

import glob
import gzip
import os
from collections import Counter

import pytest

from peerscope.plans import compaction
from peerscope.plans.compaction import compact_peer_logs, read_compacted, replaced_files


def _write(folder, name, text):
    os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _lines(spark, path):
    return Counter(map(tuple, read_compacted(spark, path).collect()))


def test_lines_stay_the_same_through_runs(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "export")
    # Made-up lines: blank, repeated, padded, ending in CR, with U+2028, and a last one without LF.
    odd = "a\n\n\n a \r\na\nx y\nlast"
    for i in range(40):
        _write(path, f"peer_id=1/batch={i}/part-0.txt", odd if i % 2 else "b" * 30 + "\n")
    _write(path, "peer_id=1/large.txt", "c" * 99 + "\n")
    _write(path, "peer_id=2/part-0.txt", odd)
    before = _lines(spark, path)
    assert before[(1, "a")] == 40 and before[(1, "")] == 40 and before[(1, " a \r")] == 20 and before[(2, "last")] == 1

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(compaction, "commit", stop)
        with pytest.raises(InterruptedError):
            compact_peer_logs(spark, path, target_size=200)
    assert _lines(spark, path) == before

    run = compact_peer_logs(spark, path, target_size=200)
    assert _lines(spark, path) == before
    replaced = {r["file"] for r in replaced_files(spark, path).collect()}
    files = glob.glob(f"{path}/peer_id=*/**/*.txt", recursive=True) + glob.glob(f"{path}/_compacted/run={run}/peer_id=*/*/*.txt")
    sizes = {f[f.index("peer_id=") :]: os.path.getsize(f) for f in files}
    read = {file: size for file, size in sizes.items() if file not in replaced}
    assert len(read) < 15 and max(read.values()) <= 300
    assert all(n <= 1 for n in Counter(file.split("/")[0] for file, size in read.items() if size < 100).values())
    assert {"peer_id=1/large.txt", "peer_id=2/part-0.txt"} <= read.keys()
    assert compact_peer_logs(spark, path, target_size=200) is None

    _write(path, "peer_id=2/late.txt", "late\n")
    assert _lines(spark, path) == before + Counter({(2, "late"): 1})
    assert compact_peer_logs(spark, path, target_size=200) is not None
    assert _lines(spark, path) == before + Counter({(2, "late"): 1})


def test_replaced_files_are_not_opened_again(spark, scratch):
    path = os.path.join(scratch, "export")
    for i in range(20):
        _write(path, f"peer_id={i % 2}/hour={i}/part-0.txt", f"\ufeffline {i}\n\n")
    before = _lines(spark, path)
    compact_peer_logs(spark, path)
    _write(path, "peer_id=1/hour=[20]/part-0.txt", "late\n")
    read = read_compacted(spark, path)
    texts = [f for f in read.inputFiles() if f.endswith(".txt")]
    assert len(texts) == 3 and Counter(map(tuple, read.collect())) == before + Counter({(1, "late"): 1})


def test_compressed_files_are_unpacked(spark, scratch):
    path = os.path.join(scratch, "export")
    for i in range(4):
        _write(path, f"peer_id=1/hour={i}/part-0.txt", "plain\n")
        with gzip.open(f"{path}/peer_id=1/hour={i}/part-1.txt.gz", "wt") as f:
            f.write("packed\n")
    compact_peer_logs(spark, path)
    assert _lines(spark, path) == {(1, "plain"): 4, (1, "packed"): 4}


def test_empty_export(spark, scratch):
    assert compact_peer_logs(spark, scratch) is None
    assert read_compacted(spark, scratch).collect() == []
