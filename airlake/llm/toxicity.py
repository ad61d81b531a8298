"""Score texts for abuse by a lexicon learned from labelled documents.

Word beginnings that mark abusive documents far beyond chance form a trie. Its
intersection with Levenshtein automata, built state by state as texts need it,
finds them in any word, misspelled ones included. Each hit counts by how
surely its term and edits mark abuse, and less where the words around it quote
or report it. The sum is turned into a probability by the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored

# Labelled documents that the lexicon and its weights are learned from, at most about so many.
LABELLED = 20_000
SHORTEST, LONGEST = 4, 12  # letters of a term
LEXICON = 2000  # terms kept at most, the surest first
HELD = 200_000  # different terms that a task holds before it hands on their counts
WINDOW = 60  # characters of context on either side of a hit
QUOTED = 0.25  # what a quoted hit counts, against 1
MISSPELLED = 0.75  # what a hit with edits counts of its term's weight, before labels say otherwise
# Steps of the summed weight that the probability is learned for.
STEP, STEPS = 0.5, 24

_TOKEN = re.compile(r"\w(?:[^\s.,;:!?|()\"“”«»„]*\w)?")
_OPENING, _CLOSING = re.compile(r"[\"“«„][^\"“”«»„]*$"), re.compile(r"^[^\"“«„]*[\"”»“]")
# Words that report what someone said rather than say it.
_REPORTING = re.compile(r"\b(?:said|says|called|quote|quoted|quoting|the word|the term|wrote)\b[^.!?]*$")


def edits_allowed(term: str) -> int:
    """None below five letters, one up to eight, then two."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Matcher:
    """Finds the term nearest to the beginning of a word, within the edits its length allows.

    A term that ends in a blank must match the whole word.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.allowed = [0]  # most edits of any term below a node
        for i, term in enumerate(terms):
            node, most = 0, edits_allowed(term.rstrip())
            for letter in term:
                self.allowed[node] = max(self.allowed[node], most)
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
            self.allowed[node] = max(self.allowed[node], most)
            self.ends[node] = i
        self.letters = {c for t in terms for c in t}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.hits: list[tuple[int, int] | None] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0}) if terms else -1
        self.known: dict[str, tuple[int, int] | None] = {}

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a set of (trie node, edits so far), with skipped letters of terms added; -1 if empty."""
        queue = list(reached.items())
        while queue:
            node, edits = queue.pop()
            if reached[node] < edits:
                continue
            for letter, child in self.children[node].items():
                if letter != " " and edits < self.allowed[child] and reached.get(child, 99) > edits + 1:
                    reached[child] = edits + 1
                    queue.append((child, edits + 1))
        if not reached:
            return -1
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.hits.append(min(((e, self.ends[n]) for n, e in key
                                  if n in self.ends and e <= edits_allowed(self.terms[self.ends[n]].rstrip())), default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            for other, child in self.children[node].items():
                cost = edits + (other != letter)
                if cost <= (self.allowed[child] if " " not in (other, letter) else edits) and reached.get(child, 99) > cost:
                    reached[child] = cost
            if letter != " " and edits < self.allowed[node] and reached.get(node, 99) > edits + 1:
                reached[node] = edits + 1
        return self._state(reached)

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the best hit."""
        state, best = self.start, None
        for letter in word + " ":
            if state < 0:
                break
            if letter not in self.letters:
                letter = ""
            if (after := self.steps[state].get(letter)) is None:
                after = self.steps[state][letter] = self._step(state, letter)
            state = after
            if state >= 0 and (hit := self.hits[state]) and (best is None or hit < best):
                best = hit
        return best

    def hits_in(self, text: str) -> list[tuple[int, int, bool]]:
        """(edits, term number, quoted) of every word that hits a term."""
        text = text.lower()
        new = [w for w in set(_TOKEN.findall(text)) if w not in self.known]
        if len(self.known) > 500_000:
            self.known = {w: h for w, h in self.known.items() if h}
            new = [w for w in set(_TOKEN.findall(text)) if w not in self.known]
        for word in new:
            self.known[word] = self.find(word)
        out = []
        if any(map(self.known.get, set(_TOKEN.findall(text)))):
            for m in _TOKEN.finditer(text):
                if hit := self.known[m[0]]:
                    before, after = text[max(0, m.start() - WINDOW):m.start()], text[m.end():m.end() + WINDOW]
                    out.append((*hit, bool(_OPENING.search(before) and _CLOSING.search(after) or _REPORTING.search(before))))
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, the weight of each (edits, term number), and the probability at each step of the summed weight."""

    terms: tuple[str, ...]
    weights: dict[tuple[int, int], float]
    chances: tuple[float, ...]

    def level(self, hits: list[tuple[int, int, bool]]) -> int:
        total = sum(self.weights.get((e, t), 0.0) * (QUOTED if quoted else 1.0) for e, t, quoted in hits)
        return min(int(total / STEP), STEPS - 1)


def _beginnings(text: str) -> set[str]:
    words = {w for w in _TOKEN.findall(text.lower()) if len(w) >= 3}
    return {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)} | {w + " " for w in words if len(w) <= LONGEST}


def counted_terms(texts: Iterable[tuple[str, int]], held: int = HELD) -> Iterator[pa.RecordBatch]:
    """(term, toxic, clean): how many of ``texts`` (text, label) have each term; a term may come several times, its counts add up.

    Whenever ``held`` terms are counted they are handed on, so memory does not grow with the texts.
    """
    found: dict[str, list[int]] = {}

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *[pa.array([n[label] for n in found.values()], pa.int64()) for label in (1, 0)]],
                                          names=["term", "toxic", "clean"])

    for text, label in texts:
        for term in _beginnings(text):
            found.setdefault(term, [0, 0])[label] += 1
        if len(found) >= held:
            yield counts()
            found.clear()
    yield counts()


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int, tested: int) -> list[str]:
    """Terms whose documents are toxic more often than any of ``tested`` random terms would be.

    Of nested terms the shortest stands, lengthened while one continuation keeps nine in ten of its toxic documents.
    """
    base = toxic / max(toxic + clean, 1)

    def surprise(t: int, c: int) -> float:
        p = t / (t + c)
        return (t + c) * (p * math.log(p / base) + (0 if c == 0 else (1 - p) * math.log((1 - p) / (1 - base)))) if base < 1 else 0.0

    sure = {w: surprise(t, c) for w, (t, c) in counts.items() if t and t > 4 * c and t / (t + c) > base}
    sure = {w: s for w, s in sure.items() if s > math.log(max(tested, 1)) + 2}
    longer: dict[str, list[str]] = defaultdict(list)
    for w in sure:
        longer[w[:-1]].append(w)
    chosen: dict[str, float] = {}
    for w in sorted(sure, key=lambda w: (len(w), w)):
        if any(w[:k] in sure for k in range(SHORTEST, len(w))):
            continue
        while (kids := longer.get(w)) and counts[kid := max(kids, key=lambda k: (counts[k][0], k))][0] >= 0.9 * counts[w][0]:
            w = kid
        chosen[w] = sure[w]
    return sorted(sorted(chosen, key=lambda w: (-chosen[w], w))[:LEXICON])


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most: int = LABELLED) -> ToxicityModel:
    """Learn from rows whose ``label`` is 0 or 1; of more than ``most`` rows, from about so many chosen by a hash of ``key``."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(label).cast("int").alias("toxic"), F.xxhash64(key).alias("place"))
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = min(1.0, most / max(sum(n.values()), 1))
    if share < 1:
        rows = rows.where(F.pmod("place", F.lit(1_000_000)) < int(share * 1_000_000))
        n = {k: max(1, round(v * share)) for k, v in n.items()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic:
        return ToxicityModel((), {}, (0.0,) * STEPS)
    rows = stored(rows.select("text", "toxic"), "labelled-texts")  # read by every pass below

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counted_terms(((value.as_py(), label) for batch in batches for value, label in zip(batch.column(0), batch.column(1).to_pylist())))

    counted = (rows.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # A term of few toxic documents is never surprising enough; what passes is bounded by the labelled rows.
    found = {r["term"]: (r["toxic"], r["clean"]) for r in counted.where("toxic >= 3 and toxic > 4 * clean").collect()}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for batch in batches:
            for value in batch.column(0):
                words = ["", *_TOKEN.findall(value.as_py().lower())]
                for before, word in zip(words, words[1:]):
                    pairs.update((term, before) for term in _beginnings(word) if term in found)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*pairs) if pairs else ([], []))], names=["term", "before"])

    # Copies of one text are one piece of evidence: a term counts as often as it follows another word.
    varied = {r["term"]: r["count"] for r in rows.where("toxic = 1").select("text").mapInArrow(neighbours, "term string, before string")
              .distinct().groupBy("term").count().collect()}
    counts = {w: (min(t, varied.get(w, 0)), c) for w, (t, c) in found.items()}
    terms = choose_terms(counts, toxic, clean, 100 * (toxic + clean))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            hits = [matcher.hits_in(v.as_py()) for v in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([[x for h in own for x in map(int, h)] for own in hits], pa.list_(pa.int64()))],
                                             names=["toxic", "hits"])

    documents = [(r["toxic"], [(e, t, bool(q)) for e, t, q in zip(r["hits"][::3], r["hits"][1::3], r["hits"][2::3])])
                 for r in rows.select("text", "toxic").mapInArrow(features, "toxic int, hits array<long>").where("size(hits) > 0").collect()]
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for label, hits in documents:
        seen[label].update({(e, t) for e, t, _ in hits})
    # From 0 (no better than chance) to 1 (always toxic).
    weights = {}
    base = toxic / (toxic + clean)
    for k in seen[1]:
        p = (seen[1][k] + base) / (seen[1][k] + seen[0][k] + 1)
        if p > base:
            weights[k] = (p - base) / (1 - base)
    for i, term in enumerate(terms):  # misspellings that no labelled document has
        for edits in range(1, edits_allowed(term.rstrip()) + 1):
            if not seen[0][edits, i] and not seen[1][edits, i]:
                weights[edits, i] = MISSPELLED * weights.get((0, i), 0.0)
    model = ToxicityModel(tuple(terms), weights, (0.0,) * STEPS)
    levels = np.zeros((STEPS, 2))
    for label, hits in documents:
        levels[model.level(hits), label] += 1
    levels[0] += np.array([clean, toxic]) - levels.sum(axis=0)
    levels = np.maximum(levels, 0)
    # Levels without documents take the next lower one's chance; more abuse never scores lower.
    chances, last = [], 0.0
    for c, t in levels:
        last = max(last, (t + base) / (c + t + 1)) if c + t else last
        chances.append(float(min(last, 1.0)))
    return ToxicityModel(tuple(terms), weights, tuple(chances))


def score_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``texts`` with the probability ``toxicity`` (0 to 1) of each whole text; NULL counts as empty."""
    terms = list(model.terms)

    def run(batches: Iterator[tuple[Column]]):
        matcher = Matcher(terms)
        for batch in batches:
            yield batch.map(lambda value: model.chances[model.level(matcher.hits_in(value))])

    import pandas as pd

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return texts.withColumn("toxicity", F.pandas_udf(run, "double")(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))
