"""Packing, mixing, fingerprints, archives, classifiers and secrets."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelcatalog.llm import fingerprints, warc
from modelcatalog.llm.mixing import mix, repeat_to_mix
from modelcatalog.llm.packing import pack, plan_sequences
from modelcatalog.llm.quality import document_features, features, keep_good, preference_pairs, rank_quality
from modelcatalog.llm.secrets import KINDS, find_secrets, redact, secret_spans
from modelcatalog.llm.toxicity import Lexicon, score_toxicity


def test_pack_round_trip(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), pack(docs, path).collect()
    placed, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces[doc] == {k: (a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes()))
                               for k, a in enumerate(range(0, len(ids), 2048))}
    assert pack(docs.limit(0), path).count() == 0


def test_plan_places_every_piece():
    rng = np.random.default_rng(0)
    for n in (1, 7, 300, 3000):
        lengths = Counter(np.minimum(np.exp(rng.normal(6.3, 0.9, n)).astype(int) + 1, 2048).tolist())
        plan, given, used = plan_sequences(dict(lengths), 2048), Counter(), defaultdict(int)
        for length, first, count, sequence, offset in plan:
            assert first == given[length]
            given[length] += count
            for i in range(count):
                used[sequence + i] = max(used[sequence + i], offset + length)
        assert given == lengths and max(used.values()) <= 2048
        assert len(used) <= 1.01 * sum(k * v for k, v in lengths.items()) / 2048 + 2


def test_mix_meets_targets(docs, texts):
    rows = mix(docs).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken == r.copies * r["size"] <= 3 * r["size"] for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(sizes.values()))
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= max(5, 0.05 * target) or target > words
    assert sorted(rows) == sorted(mix(docs).collect())
    assert repeat_to_mix(docs).count() == sum(r.copies for r in rows)
    assert mix(docs.limit(0)).count() == 0


def test_mix_fills_up_around_long_documents(spark):
    """Every source has one very long document; what it leaves open goes to shorter ones."""
    rows = [(1000 * s + i, f"s{s}", "w " * (9000 if i == 0 else 20 + i % 60)) for s in range(9) for i in range(400)]
    by_source = defaultdict(list)
    for r in mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        by_source[r.doc_id // 1000].append(r)
    for own in by_source.values():
        short = own[0].target - sum(r.taken for r in own)
        least = int(own[0].target / own[0].source_size + 1e-9)
        assert short > -1e-3 and {r.copies for r in own} <= {least, least + 1}
        assert all(r["size"] > short for r in own if r.copies == least)


def test_repeated_documents_need_no_id(spark):
    """Rows without id, or with an id that another source has too, are taken as often as the mix says."""
    rows = [(None if i % 3 else i // 6, f"s{i % 2}", f"{i} " * (5 + i % 7)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    said, taken = Counter(), Counter()
    for r in mix(docs).collect():
        said[r.doc_id, r["size"]] += r.copies
    for r in repeat_to_mix(docs).collect():
        taken[r.doc_id, len(r.text.split())] += 1
    assert taken == +said and any(doc is None for doc, _ in taken)


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for k, doc in enumerate(order):
        text, following = texts[doc] or "", texts[order[(k + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].fingerprint == fingerprints.to_text(fingerprints.sketch(text.encode()))
        assert 0 <= rows[doc].near_edited <= 1
    assert rows[71].fingerprint == rows[3].fingerprint
    a, b = (fingerprints.sketch(" ".join(map(str, range(x, x + 4000))).encode()) for x in (0, 1000))
    assert fingerprints.resemblance(a, b) == pytest.approx(0.6, abs=0.15)
    assert fingerprints.containment(a, b) == pytest.approx(0.75, abs=0.2)
    assert fingerprints.distinct(fingerprints.merge(a, b)) == pytest.approx(5000, rel=0.3)
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, texts, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i} b", t, "z") for i, t in texts.items()],
                                  "page_id long, url string, html string, frame string").repartition(3)
    rows = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    first: dict[bytes, int] = {}
    for page in sorted(texts):
        payload = (texts[page] or "").encode()
        response = first.setdefault(payload, page)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(rows[page]) == (page, len(payload), digest, "response" if response == page else "revisit",
                                     None if response == page else response)
    assert warc.archive_round_trip(pages.limit(0)).count() == 0
    good = warc.record(1, None, b"abc", 3, warc.sha1_base32(b"abc"), None)
    assert warc.parse(good)["payload"] == b"abc"
    for bad in (good[:-1], good.replace(b"abc", b"abd"), good.replace(b"WARC/1.1", b"WARX/1.1")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_classifiers_on_held_out_rows(spark):
    """Texts made up for the test: half of them shout, some insult, at times misspelled."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeioutrnsl"), rng.integers(3, 9))) for _ in range(600)]
    rows = []
    for i in range(900):
        text = rng.choice(words, rng.integers(20, 90)).tolist()
        toxic = i % 5 == 0
        if toxic:
            text[7] = "blockhead," if i % 10 else "blokhead"
            text[11] = "dimwit"
        text = " ".join(text)
        rows.append((i, text.upper() + "!!" if i % 2 else text, int(i % 2 == 0), int(toxic)))
    rows += [(900, None, None, None), (901, "", 1, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    held = F.col("doc_id") % 3 == 1
    for scored, label in ((rank_quality(df.select("doc_id", "text"), df, held), 2),
                          (score_toxicity(df.select("doc_id", "text"), df, held), 3)):
        got = {r.doc_id: r for r in scored.collect()}
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and (r.score >= 0.7) == r.predicted for r in got.values())
        tested = [r for r in rows if r[0] % 3 == 1 and r[label] is not None]
        assert np.mean([got[r[0]].predicted == r[label] for r in tested]) > 0.95
    assert keep_good(df, df).columns == df.columns
    assert rank_quality(df, df.limit(0), held).where("predicted = 0").count() == 0
    assert score_toxicity(df, df.limit(0), held).where("predicted = 1").count() == 0


def test_lexicon_allows_one_edit():
    lexicon = Lexicon({"scoundrel$": 5.0, "knav": 3.0})
    for word, weight, right in [("scoundrel", 5, True), ("scondrel", 5, False), ("scoundrell", 5, False), ("knaves", 3, True),
                                ("scoumdrel", 5, False), ("scomdrel", 0, False), ("kave", 0, False), ("", 0, False)]:
        assert lexicon.find(word)[:2] == (weight, right)


def test_secrets(spark):
    """Credentials made up for the test."""
    key = "q9Zx81LmPw73KdTr55VbNc02"
    texts = ["é my Password: 'hunter22' and token=abc, API_KEY = \"" + key + "\"", "AKIA" + "Z9" * 9 + " " + "0af3" * 8,
             "token=token:abcdef secret=short", None, "", "plain words only " * 40, "password=" + "a" * 20_000]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, hex int")
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in secret_spans(df).collect():
        text = texts[r.doc_id] or ""
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(base))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == n for _, k, _ in base) for n in range(3))
    clean = {r.doc_id: r.text for r in redact(df.drop("hex")).collect()}
    assert clean[0] == "é my [secret]' and token=abc, [secret]\"" and clean[3] is None and clean[5] == texts[5]


def test_models_tell_random_strings(spark):
    """Tokens made up for the test; those without a keyword before them are left to the models."""
    rng = np.random.default_rng(2)
    signs = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    token = lambda: "".join(rng.choice(signs, 32))
    rows = [(i, f"token={token()}") for i in range(60)]
    parts = ["".join(rng.choice(list("aeiou")) if k % 2 else rng.choice(list("bdlmnrst")) for k in range(6)) for _ in range(90)]
    rows += [(i, " ".join("_".join(rng.choice(parts, 4)) for _ in range(20))) for i in range(60, 120)]
    rows += [(i, f"see {token()} there") for i in range(200, 240)]
    rows += [(300, "image " + "".join(rng.choice(signs, 1_000_000)) + " end")]  # an unbroken run, as of embedded files
    found = {r.doc_id: len(r.random) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[i] for i in range(200, 240)) >= 38 and not any(found[i] for i in range(60, 120))
    assert found[300] == 1


def test_quality_learns_from_every_label(spark):
    """Two kinds of good texts, one of them rare: its few labels count however many others there are."""
    rows = [(i, "rare # sign" if i % 5000 == 0 else "plain good text" if i % 2 else "bad text; " * 2, int(i % 2 or i % 5000 == 0)) for i in range(30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = document_features(df).join(df.select("doc_id", F.col("quality").alias("label")), "doc_id")
    good = sum(r[2] for r in rows)
    pairs = preference_pairs(known, good, len(rows) - good)
    assert pairs.count() == max(good, len(rows) - good)
    hash_sign = int(features(b"#").argmax())
    assert pairs.where(F.col("difference")[hash_sign] > 0).count() == 6
    got = rank_quality(df, df, F.lit(False)).select("doc_id", "predicted").join(df, "doc_id")
    assert got.where("predicted != quality").count() == 0
