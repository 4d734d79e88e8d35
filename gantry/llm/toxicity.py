"""Toxicity scores from a subsequence string kernel.

Two words are alike by the letter triples they share in order, where gaps inside a triple
count less; an insult with inserted characters or another ending stays close to itself.
A support vector machine separates words over this kernel, with a set of landmark words
standing for the whole training set (Nyström). Labels belong to whole documents, so the
word that speaks most for toxicity stands for a sentence and a document, in training as
in scoring.

The fitted machine is linear in the triples, so it is kept as one weight for each hashed
triple, and scoring a word is a handful of lookups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Offsets of a triple's second and third letter, with its weight: halved for each gap.
TRIPLES = [((j, k), 0.5 ** (k - 2)) for k in (2, 3, 4) for j in range(1, k)]
BUCKETS = 1 << 18
#: Longer words are cut into overlapping parts of so many letters.
PART, OVERLAP = 24, 8

SPELLED = re.compile(r"(?<!\S)(\w)[ .*_-]+(?=\w(?!\S))")
NOT_LETTERS = re.compile(r"[\W\d_]+")
DIGIT_LETTERS = str.maketrans("01345$@", "oieassa")

#: Chunks whose margins a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def letters(chunk: str) -> str:
    """The letters of a chunk in lower case; digits that look like letters count as such."""
    plain = chunk.lower()
    return plain if plain.isalpha() else NOT_LETTERS.sub("", plain.translate(DIGIT_LETTERS))


def chunks_of(texts: pa.Array) -> pa.Array:
    """Blank-separated chunks of each text, after words spelled letter by letter are joined."""
    joined = [SPELLED.sub(r"\1", t or "").replace("\n", " ") for t in texts.to_pylist()]
    return pc.split_pattern(pa.array(joined, pa.large_string()), " ")


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed triples (0: none) of all parts of the words, their weights, and each part's word."""
    parts = [(w[a : a + PART], i) for i, w in enumerate(words) for a in range(0, max(1, len(w) - OVERLAP), PART - OVERLAP)]
    width = max([5, *(len(p) for p, _ in parts)])
    flat = np.array([p for p, _ in parts], dtype=f"<U{width}")
    codes = flat.view(np.uint32).reshape(len(parts), width).astype(np.int64)
    found = np.zeros((len(parts), width, len(TRIPLES)), np.int32)
    for t, ((j, k), _) in enumerate(TRIPLES):
        a, b, c = codes[:, : width - k], codes[:, j : width - k + j], codes[:, k:]
        mixed = ((a * 1_000_003 + b) * 998_244_353 + c * 7919) % (BUCKETS - 1) + 1
        found[:, : width - k, t] = np.where(c > 0, mixed, 0)
    weights = np.array([w for _, w in TRIPLES], np.float32) * (found > 0)
    return found.reshape(len(parts), -1), weights.reshape(len(parts), -1), np.array([i for _, i in parts])


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each hashed triple, the threshold, and the calibration of document scores."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's decision for each word; words under three letters get the threshold's."""
        if not words:
            return np.array([])
        found, weight, owner = triples(words)
        norm = np.sqrt(np.maximum((weight**2).sum(1), 1e-9))
        part = (self.weights[found] * weight).sum(1) / norm + self.bias
        out = np.full(len(words), -np.inf)
        np.maximum.at(out, owner, part)
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 20) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last column of ``x`` is the bias."""
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        inside = y * (x @ w) < 1
        xi, ci = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (xi * ci[:, None]).T @ xi, xi.T @ (ci * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that give 0.5 in the middle of the margins where the most labels come out right.

    The slope makes the score 0.9 halfway from there to the mean of the toxic side.
    """
    order = np.argsort(-x, kind="stable")
    right = np.cumsum(np.where(y[order] == 1, 1, -1))
    most = np.flatnonzero(right == right.max())
    best = int(most[len(most) // 2])
    edge = (x[order][best] + x[order][min(best + 1, len(x) - 1)]) / 2
    above = x[(x > edge) & (y == 1)]
    slope = 2 * np.log(9) / max(0.3, above.mean() - edge if len(above) else 1.0)
    return float(slope), float(-slope * edge)


def fit(texts: list[str | None], labels: list[int], landmarks: int = 256, rounds: int = 3, seed: int = 5) -> ToxicityModel:
    """Fit on labelled documents. Without examples of both classes every text gets the mean label."""
    y = np.array(labels, dtype=float)
    if len(set(labels)) < 2:
        rate = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.001
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    # Documents are kept as numbers of distinct words, which take far less memory than the words.
    place: dict[str, int] = {}
    members = []
    for start in range(0, len(texts), 128):
        for chunks in chunks_of(pa.array(texts[start : start + 128], pa.string())).to_pylist():
            own = sorted({w for w in map(letters, set(chunks)) if len(w) > 2})
            members.append(np.array([place.setdefault(w, len(place)) for w in own], np.int32))
    words = list(place)
    del place

    # Every fifth document is kept out of the machine and sets its threshold.
    learn = np.arange(len(members)) % 5 != 0
    if len(set(y[learn])) < 2 or len(set(y[~learn])) < 2:
        learn[:] = True
    seen = np.unique(np.concatenate([m for m, own in zip(members, learn) if own]))

    # First evidence of a word: how much likelier its best stem is in toxic documents.
    stems = lambda word: (word[:n] for n in range(3, min(len(word), 12) + 1))
    toxic_uses, clean_uses = Counter(), Counter()
    for bag, label, own in zip(members, labels, learn):
        if label and own:
            toxic_uses.update({s for i in bag for s in stems(words[i])})
    toxic_uses = Counter({s: k for s, k in toxic_uses.items() if k > 1})
    for bag, label, own in zip(members, labels, learn):
        if not label and own:
            clean_uses.update({s for i in bag for s in stems(words[i]) if s in toxic_uses})
    n1, n0 = y[learn].sum(), (1 - y[learn]).sum()
    rate = {s: (k / n1, clean_uses[s] / n0) for s, k in toxic_uses.items()}
    evidence = {s: (p - q) / np.sqrt(p / n1 + q / n0 + 1 / n1**2) for s, (p, q) in rate.items() if p > 3 * q}
    score = lambda word: max((evidence.get(s, 0.0) for s in stems(word)), default=0.0)
    del toxic_uses, clean_uses, rate

    margin = np.array([score(w) for w in words]) - 2.5
    rng = np.random.default_rng(seed)
    model = None
    for _ in range(rounds):
        # The word that speaks most for toxicity stands for a document; clean ones also give others.
        witness = np.array([m[np.argmax(margin[m])] if len(m) and own else -1 for m, own in zip(members, learn)])
        toxic = np.unique(witness[(y == 1) & (witness >= 0)])
        toxic = toxic[margin[toxic] > 0]
        clean = np.unique(np.concatenate([witness[(y == 0) & (witness >= 0)], rng.choice(seen, min(len(seen), 20_000))]))
        clean = np.setdiff1d(clean, toxic)
        if not len(toxic):
            break
        chosen = np.concatenate([rng.permutation(toxic)[: landmarks // 2], rng.permutation(clean)[: landmarks // 2]])
        mark, weight, owner = triples([words[i] for i in chosen])
        used, at = np.unique(mark, return_inverse=True)
        table = np.zeros((len(used), len(chosen)), np.float32)
        unit = weight / np.sqrt(np.maximum((weight**2).sum(1, keepdims=True), 1e-9))
        np.add.at(table, (at.reshape(mark.shape), np.broadcast_to(owner[:, None], mark.shape)), unit)
        row = np.full(BUCKETS, len(used))
        row[used] = np.arange(len(used))
        table[used == 0] = 0
        full = np.vstack([table, np.zeros((1, len(chosen)), np.float32)])

        def kernel(ids: np.ndarray) -> np.ndarray:
            found, weight, owner = triples([words[i] for i in ids])
            unit = weight / np.sqrt(np.maximum((weight**2).sum(1, keepdims=True), 1e-9))
            parts = np.zeros((len(found), len(chosen)), np.float32)
            place = row[found]
            for column in np.flatnonzero((place < len(used)).any(0)):
                live = np.flatnonzero(place[:, column] < len(used))
                parts[live] += full[place[live, column]] * unit[live, column, None]
            out = np.zeros((len(ids), len(chosen)), np.float32)
            np.add.at(out, owner, parts)
            return out

        values, vectors = np.linalg.eigh(kernel(chosen).astype(float))
        keep = values > 1e-3
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        ids = np.concatenate([toxic, clean])
        target = np.concatenate([np.ones(len(toxic)), -np.ones(len(clean))])
        x = np.column_stack([kernel(ids) @ whiten, np.ones(len(ids))])
        solved = _newton(x, target, np.where(target > 0, len(clean) / len(toxic), 1.0))
        weights = np.zeros(BUCKETS, np.float32)
        weights[used] = table @ (whiten @ solved[:-1])
        weights[0] = 0
        model = ToxicityModel(weights, float(solved[-1]), 1.0, 0.0)
        margin = np.concatenate([model.margins(words[a : a + 10_000]) for a in range(0, len(words), 10_000)])
    if model is None:
        return fit([], [], landmarks)
    top = np.array([margin[m].max() if len(m) else -2.0 for m in members])
    return ToxicityModel(model.weights, model.bias, *(_calibrate(top, y) if learn.all() else _calibrate(top[~learn], y[~learn])))


def fit_toxicity(labelled: DataFrame, *, max_documents: int = 6_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on at most about ``max_documents`` labelled rows, drawn by the hash of their key.

    That many documents are held by the driver; rows with a null label are left out.
    """
    rows = labelled.filter(F.col(label).isNotNull()).select(key, text, F.col(label).cast("int").alias("label"))
    count = rows.count()
    part = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_documents / max(1, count)))
    sample = rows.filter(part | F.lit(count <= max_documents)).orderBy(key).select(text, "label").toPandas()
    return fit(sample[text].tolist(), sample["label"].tolist())


def score_documents(df: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add a probability of toxicity for every whole text, from the text alone.

    Null and empty texts get the score of a text without any suspicious word. Equal texts get
    equal scores; an existing column of the score's name is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def probabilities(texts: pa.Array, known: dict[str, float]) -> pa.Array:
        out = []
        for start in range(0, len(texts), 512):
            chunks = chunks_of(texts.slice(start, 512))
            coded = pc.dictionary_encode(chunks.flatten())
            distinct = coded.dictionary.to_pylist()
            if len(known) > REMEMBERED:
                known.clear()
            new = [c for c in distinct if c not in known]
            known.update(zip(new, sent.value.margins([letters(c) for c in new]).tolist()))
            margins = np.array([known[c] for c in distinct])[coded.indices.to_numpy()]
            sizes = pc.list_value_length(chunks).to_numpy()
            out.append(np.maximum.reduceat(margins, np.cumsum(sizes) - sizes))
        return pa.array(sent.value.probability(np.concatenate(out)) if out else [], pa.float64())

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}  # goes with the task, so later ones have the memory
        for texts in batches:
            yield probabilities(texts, known)

    return df.withColumn(score, scored(F.col(text)))
