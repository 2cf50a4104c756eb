"""Score documents for toxicity by a lexicon that tolerates misspelling.

The lexicon is learned from labelled documents: whole words, and beginnings of
words, that toxic documents have far more often than others. A trie of the
lexicon is walked together with the Levenshtein automaton of one edit, so that
a misspelled term is found as well. Words around each find tell a quotation
from abuse. Finds, weighted by how telling their terms are, give the score by
logistic regression.
"""

from __future__ import annotations

from math import log, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelcatalog.llm.common import map_batches, stage

TOXIC_FROM = 0.7
#: Labelled documents to learn from at most; half teach the lexicon, half the score.
LABELLED = 20_000
#: Shortest and longest beginning of a word that can be a term, and shortest word that may be misspelled.
STEMS, MISSPELLED = range(4, 9), 5
END = "$"
#: Words to each side of a find that can mark it as quoted, and what marks it.
WINDOW = 8
OPENS, CLOSES = "\"'“‘«„", "\"'”’»“"
REPORTS = frozenset("said says wrote writes called calls quote quoted quotes word term".split())
TRIM = ".,;:!?()[]{}<>|*&%$#@~\"'“”‘’«»„"


def spelled(words: list[str]) -> list[str]:
    return [w.strip(TRIM) for w in words]


def terms(text: str) -> set[str]:
    """The distinct words of a text, each closed by ``END``, and their beginnings."""
    words = set(spelled(text.lower().split()))
    return {w[:n] for w in words for n in STEMS if len(w) >= n} | {w + END for w in words if w}


NOTHING = (0.0, False, "")


class Lexicon:
    """A trie of weighted terms, walked with an automaton that allows one edit.

    A state holds trie nodes with the edits spent to reach them. States are
    made as words need them and then remembered, so most words cost a few
    look-ups.
    """

    def __init__(self, weights: dict[str, float], misspelled: dict[str, float] | None = None):
        self.weights = weights, (weights if misspelled is None else misspelled)
        self.trie: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.deep: list[bool] = [False]  # leads to a whole word long enough to be misspelled
        for term in weights:
            node, far = 0, len(term) > MISSPELLED and term[-1] == END
            for c in term:
                if c not in self.trie[node]:
                    self.trie[node][c] = len(self.trie)
                    self.trie.append({})
                    self.term.append(None)
                    self.deep.append(False)
                self.deep[node] |= far
                node = self.trie[node][c]
                self.deep[node] |= far
            self.term[node] = term
        self.states: list[frozenset] = []
        self.number: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.best: list[tuple[float, bool, str]] = []
        self._numbered(frozenset())  # state 0 leads nowhere
        self.start = self._numbered(self._closed({(0, 0)}))
        self.known: dict[str, tuple[float, bool, str]] = {}

    def _numbered(self, state: frozenset) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.best.append(max(((self.weights[spent][t], not spent, t) for n, spent in state if (t := self.term[n])),
                                 default=NOTHING))
        return self.number[state]

    def _closed(self, nodes: set[tuple[int, int]]) -> frozenset:
        """With the nodes that leaving out one letter of a term leads to."""
        more = {(n, 1) for node, spent in nodes if not spent for c, n in self.trie[node].items()
                if c != END and self.deep[n]}
        return frozenset(nodes | more)

    def _move(self, at: int, c: str) -> int:
        out = set()
        for node, spent in self.states[at]:
            if c in self.trie[node]:
                out.add((self.trie[node][c], spent))
            if not spent and c != END:
                out |= {(n, 1) for k, n in self.trie[node].items() if k != END and self.deep[n]}  # another letter
                if self.deep[node]:
                    out.add((node, 1))  # one letter too many
        # A misspelled beginning only counts if it leads to a long whole word.
        out = {(n, spent) for n, spent in out if not spent or self.deep[n]}
        self.moves[at][c] = to = self._numbered(self._closed(out))
        return to

    def find(self, word: str) -> tuple[float, bool, str]:
        """The weight of the most telling term in a word, whether it is spelled right, and the term."""
        if (hit := self.known.get(word)) is None:
            hit, at = NOTHING, self.start
            for c in word + END:
                to = self.moves[at].get(c)
                at = self._move(at, c) if to is None else to
                if not at:
                    break
                if self.best[at] > hit:
                    hit = self.best[at]
            if len(self.known) > 300_000:
                self.known.clear()
            self.known[word] = hit
        return hit


def quoted(words: list[str], at: int) -> bool:
    """Whether the words around one place it in a quotation or report it as a word."""
    before, after = words[max(0, at - WINDOW):at + 1], words[at:at + WINDOW + 1]
    return any(w[:1] in OPENS and w[:1] for w in before) and any(w.rstrip(".,;:!?")[-1:] in CLOSES
                                                                and w.rstrip(".,;:!?") for w in after) \
        or any(w.strip(TRIM) in REPORTS for w in words[max(0, at - 3):at])


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What the lexicon finds in a text: abusive, quoted and misspelled terms by weight."""
    words = text.lower().split()
    found = {w: hit for w in set(words) if (hit := lexicon.find(w.strip(TRIM)))[0]}
    abusive = set()
    for i, w in enumerate(words):
        if w in found and w not in abusive and not quoted(words, i):
            abusive.add(w)
    direct = loose = cited = most = 0.0
    for word, (weight, right, _) in found.items():
        if word not in abusive:
            cited += weight
        elif not right:
            loose += weight
        else:
            direct += weight
            most = max(most, weight)
    return [direct / 10, most / 5, loose / 10, cited / 10, direct / (20 + len(set(words)))]


def choose_terms(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """The most telling terms and their log odds, without those that another already covers."""
    rated = []
    for term, t, c in counts:
        # Two standard deviations less in toxic and more in clean documents than counted.
        low, high = t - 2 * sqrt(t), c + 2 * sqrt(c)
        odds = log((low + 0.5) / (toxic + 1)) - log((high + 0.5) / (clean + 1)) if low > 0 else 0
        if odds > 1:
            rated.append((odds * low, term.endswith(END), len(term), term, odds, t))
    chosen: dict[str, float] = {}
    support: dict[str, int] = {}
    for _, _, _, term, odds, t in sorted(rated, reverse=True):
        covered = any(term.startswith(c) and chosen[c] >= odds - 0.7 or c.startswith(term) and t < 1.2 * support[c]
                      for c in chosen)
        if not covered:
            chosen[term], support[term] = odds, t
    return chosen


def misspelled_weights(weights: dict[str, float], counts: dict[tuple[str, int], int]) -> dict[str, float]:
    """Half a term's weight for its misspellings, less where clean documents have the like by chance."""
    return {t: max(0.0, w / 2 + log((counts.get((t, 1), 0) + 1) / (counts.get((t, 0), 0) + 1)))
            for t, w in weights.items()}


def learn_lexicon(teachers: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of terms, spelled right and misspelled, from labelled documents (``text``, ``_label``).

    Spark counts them. Only terms in at least one in fifty toxic documents are counted in the
    others, so their number is bounded by how many terms a document has.
    """
    sizes = {r._label: r["count"] for r in teachers.groupBy("_label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, {}

    def every(batches):
        for b in batches:
            yield {"term": [t for x in b["text"] for t in terms(x.as_py() or "")]}

    often = map_batches(teachers.where("_label = 1").select("text"), every, "term string").groupBy("term").count() \
        .where(F.col("count") >= max(3, toxic // 50)).collect()
    wanted = {r.term: r["count"] for r in often}

    def known(batches):
        for b in batches:
            yield {"term": [t for x in b["text"] for t in terms(x.as_py() or "") if t in wanted]}

    others = map_batches(teachers.where("_label = 0").select("text"), known, "term string").groupBy("term").count()
    clean_counts = {r.term: r["count"] for r in others.collect()}
    weights = choose_terms([(t, n, clean_counts.get(t, 0)) for t, n in wanted.items()], toxic, clean)

    def loose(batches):
        lexicon = Lexicon(weights)
        for b in batches:
            rows = []
            for text, label in zip(b["text"], b["_label"].to_pylist()):
                hits = set(map(lexicon.find, spelled(text.as_py().lower().split())))
                rows += {(term, label) for weight, right, term in hits if weight and not right}
            yield dict(zip(["term", "label"], zip(*rows) if rows else [[], []]))

    near = map_batches(teachers.where("text is not null").select("text", "_label"), loose, "term string, label int")
    counts = {(r.term, r.label): r["count"] for r in near.groupBy("term", "label").count().collect()}
    return weights, misspelled_weights(weights, counts)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression with an intercept, both labels weighing alike."""
    x = np.c_[x, np.ones(len(x))]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * w * 0.1
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * 0.1 * np.eye(len(w))
        w += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "toxic") -> DataFrame:
    """Score each document from its whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and the
    ``label`` column with 1 for toxic; other columns are ignored. Labels of rows
    where ``held_out`` (a condition on doc_id) is true are never used; null
    labels neither. Without labels of both kinds nothing is toxic. A null text
    is empty; equal texts have equal scores.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``TOXIC_FROM``).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("_label")) \
        .where(F.col("_label").isin(0, 1) & ~F.coalesce(held_out, F.lit(True))) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(LABELLED)
    known = stage(known, "labelled")  # bounded by LABELLED
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    teachers = stage(docs.join(F.broadcast(known.where(half)), "doc_id").select("text", "_label")
                     .dropDuplicates(["text"]), "teachers")
    weights, misspelled = learn_lexicon(teachers)

    def step(batches):
        lexicon = Lexicon(weights, misspelled)
        for b in batches:
            yield {"doc_id": b["doc_id"], "features": [features(t.as_py() or "", lexicon) for t in b["text"]]}

    rows = stage(map_batches(docs, step, "doc_id long, features array<double>"), "features")
    table = rows.join(F.broadcast(known.where(~half)), "doc_id").select("features", "_label").toArrow()
    y = np.array(table["_label"], int)
    x = np.array([v.as_py() for v in table["features"]], float).reshape(len(y), 5)
    w = logistic(x, y) if weights and 0 < y.sum() < len(y) else np.array([0.0] * 5 + [-3.0])
    value = sum((F.element_at("features", i + 1) * float(c) for i, c in enumerate(w[:-1])), F.lit(float(w[-1])))
    # An even chance by both labels alike is where documents start to count as toxic.
    score = 1 / (1 + F.exp(-value - F.lit(log(TOXIC_FROM / (1 - TOXIC_FROM)))))
    return rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"),
                       (score >= TOXIC_FROM).cast("int").alias("predicted"))
