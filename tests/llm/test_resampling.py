"""Importance resampling against a plain count over whole texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from modelcatalog.llm.resampling import resample


def features(text, longest):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(texts, target, longest, buckets):
    own = {i: features(t, longest) for i, t in texts.items()}
    s, t = (Counter(crc32(f.encode()) % buckets for _, fs in found for f in fs) for found in (own.values(), [features(x, longest) for x in target]))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = {}
    for i, (_, fs) in own.items():
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(f.encode()) % buckets] for f in fs)
        rows[i] = len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))
    able = sorted((i for i in rows if own[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(able[:len(able) * 30 // 100])}
    return {i: (*r, rank.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_resample(spark, docs, texts, longest):
    lines = {100: "a b\nc\n\nd e f g h\n" * 9, 101: "a b\nc\n\nD e-f g h\n" * 9}
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(lines.items()), "doc_id long, text string"))
    target = [texts[3], "Ab é\nb", None, ""]
    got = resample(more, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=500, percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == expected(texts | lines, target, longest, 500)
    assert len(got) == len(texts) + 2


def test_empty_tables(docs):
    none = docs.limit(0)
    assert resample(none, docs).count() == 0
    assert resample(docs, none).count() == docs.count()
