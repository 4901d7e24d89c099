"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to a few symbols (insult, threat, target, object, negation,
reported speech, other).  Small transducers then rewrite the symbols of one
clause: they mark what is negated, what is merely reported, and what is aimed
at somebody named before or after it.  They are composed into one machine for
each reading direction, and every clause that holds an insult or a threat is
run through both.  A threat only counts when it is aimed ("kill you", "dich
töten"), so "kill a process" is none.

A document's score weighs the matched clauses, so "you are no idiot" counts
less than "you idiot".  Matches count in proportion to the text around them:
a long document does not become toxic by its length.  Word stems that mark
toxic text and the weights of the matches are learned from labelled documents.
Labels, ids, languages and sources are never inputs of a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Labelled documents that a model is fitted on, at most.
MAX_LABELLED = 10_000

# Closed word lists in English, German, French and Spanish.
INSULTS = {"idiot", "moron", "loser", "scum", "stupid", "pathetic", "worthless", "disgusting", "imbecile",
           "dummkopf", "abschaum", "arschloch", "crétin", "connard", "salaud", "imbécil", "estúpido", "cabrón"}
THREATS = {"kill", "hurt", "stab", "strangle", "töten", "umbringen", "tuer", "frapper", "matar", "matarte"}
TARGETS = {"you", "your", "him", "her", "them", "he", "she", "they", "du", "ihr", "ihn", "sie", "tu", "vous", "tú", "usted"}
#: Forms that stand before the verb as its object.
OBJECTS = {"dich", "euch", "dir", "te", "toi", "os", "le", "les"}
NEGATIONS = {"not", "no", "never", "isn", "aren", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió"}

#: Matches counted per document, with the weights assumed before labels are seen.
FEATURES = {"insult": 3.0, "threat": 5.0, "aimed": 1.0, "negated": -1.0, "reported": -1.0}
BIAS = -3.0
#: Matches of a longer text are counted per so many words.
WORDS_PER_MATCH = 100
PRIOR_PRECISION = 0.05

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_SYMBOLS = ("insult", "threat", "target", "object", "negation", "report", "other")


@dataclass
class Transducer:
    """``steps[state, symbol] = (next state, written symbol)``; other symbols are copied and keep the state."""

    steps: dict[tuple, tuple] = field(default_factory=dict)

    def step(self, state, symbol: str) -> tuple:
        return self.steps.get((state, symbol), (state, symbol))

    def compose(self, then: Transducer, alphabet: tuple[str, ...] = _SYMBOLS) -> Transducer:
        """One machine that does what this one does and passes its output on to ``then``."""
        both, open_states = Transducer(), [(0, 0)]
        names = {(0, 0): 0}
        while open_states:
            pair = open_states.pop()
            for symbol in alphabet:
                first, written = self.step(pair[0], symbol)
                second, written = then.step(pair[1], written)
                if (first, second) not in names:
                    names[first, second] = len(names)
                    open_states.append((first, second))
                both.steps[names[pair], symbol] = (names[first, second], written)
        return both


HITS = ("insult", "threat")
MARKS = ("negated", "reported", "aimed")


def _marked(hit: str) -> list[str]:
    """A hit with every set of marks it may carry, in the order of MARKS."""
    return [hit + "".join(f"+{m}" for m in chosen) for n in range(len(MARKS) + 1) for chosen in combinations(MARKS, n)]


ALPHABET = (*_SYMBOLS, *[symbol for hit in HITS for symbol in _marked(hit) if symbol != hit])


def _marking(triggers: Collection[str], mark: str, reach: int | None, hits: Collection[str] = HITS) -> Transducer:
    """Marks hits that come after a trigger, within ``reach`` words or to the clause's end."""
    machine = Transducer()
    last = reach or 1
    for state in range(last + 1):
        for symbol in ALPHABET:
            kind, *marks = symbol.split("+")
            after = last if symbol in triggers else max(state - 1, 0) if reach else state
            if state and kind in hits:
                symbol_out = "+".join([kind, *[m for m in MARKS if m in {*marks, mark}]])
            else:
                symbol_out = symbol
            machine.steps[state, symbol] = (after, symbol_out)
    return machine


#: Reads a clause from its start: negation, reported speech, and whom a hit after them is aimed at.
FORWARDS = (_marking({"negation"}, "negated", 3).compose(_marking({"report"}, "reported", None), ALPHABET)
            .compose(_marking({"target", "object"}, "aimed", None, {"insult"}), ALPHABET)
            .compose(_marking({"object"}, "aimed", 3, {"threat"}), ALPHABET))
#: Reads what the first machine wrote from the clause's end, for those named after the hit.
BACKWARDS = (_marking({"target", "object"}, "aimed", None, {"insult"})
             .compose(_marking({"target", "object"}, "aimed", 2, {"threat"}), ALPHABET))


def clause_hits(symbols: list[str]) -> list[list[str]]:
    """The hits of a clause with their marks; threats aimed at nobody are none."""
    written = symbols
    for machine in (FORWARDS, BACKWARDS):
        state, read, written = 0, written, []
        for symbol in read:
            state, symbol = machine.step(state, symbol)
            written.append(symbol)
        written.reverse()
    found = [symbol.split("+") for symbol in written if symbol.startswith(HITS)]
    return [hit for hit in found if hit[0] != "threat" or "aimed" in hit]


@dataclass
class ToxicityModel:
    """Learned stems (a word that begins with one is an insult) and weights."""

    stems: list[str]
    weights: list[float]

    def __post_init__(self):
        words = sorted({*self.stems, *INSULTS, *THREATS}, key=lambda w: (-len(w), w))
        self.suspect = re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, words)) + ")")
        self.insult = tuple(self.stems)
        self.symbols = {w: s for s, group in zip(_SYMBOLS, (INSULTS, THREATS, TARGETS, OBJECTS, NEGATIONS, REPORTS))
                        for w in group}

    def symbol(self, word: str) -> str:
        return "insult" if word.startswith(self.insult) else self.symbols.get(word, "other")

    def features(self, text: str) -> list[float]:
        """Dampened counts of the matches in all clauses of a text, in proportion to its length."""
        counts: Counter[str] = Counter()
        text = text.lower()
        if self.suspect.search(text):
            for clause in _CLAUSE_END.split(text):
                if self.suspect.search(clause):
                    for hit in clause_hits([self.symbol(word) for word in _WORD.findall(clause)]):
                        counts.update(hit)
        share = WORDS_PER_MATCH / max(WORDS_PER_MATCH, len(_WORD.findall(text))) if counts else 1
        return [float(np.log1p(counts[f] * share)) for f in FEATURES]

    def score(self, text: str) -> float:
        x = BIAS + sum(w * f for w, f in zip(self.weights, self.features(text)))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def fit_weights(rows: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic-regression weights (Newton steps), drawn to the assumed ones where labels say little."""
    prior = np.array(list(FEATURES.values()))
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(BIAS + rows @ w, -30, 30)))
        slope = rows.T @ (p - toxic) + PRIOR_PRECISION * (w - prior)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + PRIOR_PRECISION * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return w.tolist()


STEM_LETTERS = range(3, 11)


def _word_starts(text: Column | str) -> Column:
    """Distinct beginnings (3 to 10 letters) of a text's words."""
    @arrow_udf("array<string>")
    def starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([list({w[:n] for w in set(_WORD.findall((t.as_py() or "").lower()))
                                  for n in STEM_LETTERS if n <= len(w)}) for t in texts], pa.list_(pa.string()))

    return starts(text)


def _contexts(text: Column | str, stems: frozenset[str]) -> Column:
    """Distinct pairs of a stem and the word after it."""
    @arrow_udf("array<struct<stem: string, next: string>>")
    def contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("stem", pa.string()), ("next", pa.string())]))
        for texts in batches:
            rows = []
            for t in texts:
                words = _WORD.findall((t.as_py() or "").lower())
                rows.append([{"stem": s, "next": n} for s, n in {
                    (w[:i], n) for w, n in zip(words, [*words[1:], ""]) for i in STEM_LETTERS
                    if i <= len(w) and w[:i] in stems}])
            yield pa.array(rows, kind)

    return contexts(text)


def learn_stems(labelled: DataFrame, text_col: str = "text", purity: float = 0.98) -> list[str]:
    """Word beginnings found in toxic documents and practically never in others.

    A stem needs three toxic documents, and one in two hundred of them, and as
    many different words after it: words that toxic documents share only
    because they are copies of each other have one.  Of stems that cover the
    same documents only the longest is kept.
    """
    least = max(3, (labelled.agg(F.sum("toxic")).first()[0] or 0) / 200)
    share = F.col("hits") / (F.col("hits") + F.col("clean"))
    counts = (labelled.select("toxic", F.explode(_word_starts(text_col)).alias("stem")).groupBy("stem")
              .agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("clean"))
              .where((F.col("hits") >= least) & (share >= purity)).collect())
    seen = (labelled.where("toxic = 1").select(F.explode(_contexts(text_col, frozenset(r.stem for r in counts)))
                                               .alias("c"))
            .groupBy("c.stem").agg(F.countDistinct("c.next").alias("contexts")).where(F.col("contexts") >= least))
    varied = {r.stem for r in seen.collect()}
    stems: list[str] = []
    for stem, _, _ in sorted(counts, key=lambda r: (-r.hits, -len(r.stem), r.stem)):
        if stem in varied and not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems.append(stem)
    return sorted(stems)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    most: int = MAX_LABELLED) -> DataFrame:
    """``(text, toxic)`` of at most ``most`` labelled documents, always the same ones for the same labels."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64(id_col), id_col).limit(most))
    return docs.select(id_col, F.col(text_col)).join(F.broadcast(chosen), id_col).select(text_col, "toxic")


def fit_toxicity(labelled: DataFrame, text_col: str = "text") -> ToxicityModel:
    """Learn stems and weights from a bounded table of labelled texts; without rows the word lists alone count."""
    labelled = labelled.select(text_col, "toxic").checkpoint()
    draft = ToxicityModel(learn_stems(labelled, text_col), list(FEATURES.values()))
    rows = labelled.select(_features(draft, F.col(text_col)).alias("x"), "toxic").collect()
    if rows:
        draft.weights = fit_weights(np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float))
    return draft


def _features(model: ToxicityModel, text: Column) -> Column:
    @arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return measure(text)


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Score between 0 and 1 of a text column; NULL and empty texts get the score of a text without matches."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
