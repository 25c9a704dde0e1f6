"""Keeping documents whose lines are mostly content.

Every line is labelled content or boilerplate by a linear-chain conditional
random field: a line's features and its neighbours decide together, and Viterbi
decoding finds the likeliest labels of the whole document. A document is kept
when content lines hold enough of its words. Plain counts that any reader can
verify (words, symbols, repeated lines and passages) reject very short and very
repetitive documents before that.

Null and empty texts have no words and are rejected. Texts are read whole, in
one pass a line.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
#: Training reads at most this many labelled documents, those whose id hashes
#: lowest, and all their lines, in pieces of at most this many. Only the lines'
#: features and hashes leave the tasks.
TRAINING_DOCUMENTS = 3000
TRAINING_LINES = 40
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\r\v\f"
_REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " content_share double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur more than once."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    numbers: dict[tuple[bytes, ...], int] = {}
    ids = np.array([numbers.setdefault(window, len(numbers)) for window in windows])
    again = np.bincount(ids)[ids] > 1
    inside = np.zeros(len(words), bool)
    for i in range(width):
        inside[i : i + len(windows)] |= again
    return int(inside.sum())


def line_features(line: str, repeated: bool) -> list[float]:
    """Shares between 0 and 1 that tell prose from lists, tables and noise."""
    words = line.split()
    n, chars = len(words), max(1, len(line))
    marks = sum(map(line.count, SYMBOLS + "!_=~^\\{}[]"))
    lower = sum(map(str.islower, words))
    return [
        1.0,
        min(n, 40) / 40,
        min(1.0, 4 * marks / max(1, n)),
        sum(map(str.isupper, words)) / max(1, n),
        lower / max(1, n),
        min(1.0, 10 * sum(map(line.count, "0123456789")) / chars),
        len(set(words)) / max(1, n),
        min(1.0, chars / max(1, n) / 20),
        float(line.rstrip()[-1:] in ".!?…:;\"'”»)"),
        float(repeated),
    ]


@dataclass(frozen=True)
class LineModel:
    """Weights of the two labels, content (0) and boilerplate (1)."""

    emission: np.ndarray  # features x labels
    transition: np.ndarray  # label x next label

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest label of each line (Viterbi); content wins ties."""
        scores = features @ self.emission
        best, back = scores[0], []
        for own in scores[1:]:
            ways = best[:, None] + self.transition
            back.append(ways.argmax(0))
            best = ways.max(0) + own
        out = [int(best.argmax())]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return np.array(out[::-1])


def fit_line_model(features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximises the conditional likelihood of ``labels`` (documents x lines)
    by gradient steps with momentum; ``sizes`` are the documents' lines. The
    forward and backward sums run over all documents at once."""
    n, length, width = features.shape
    emission, transition = np.zeros((width, 2)), np.zeros((2, 2))
    speed_e, speed_t = np.zeros_like(emission), np.zeros_like(transition)
    real = np.arange(length) < sizes[:, None]
    gold = np.eye(2)[labels] * real[..., None]
    gold_pairs = np.einsum("nla,nlb->ab", gold[:, :-1], gold[:, 1:])
    total = max(1, real.sum())
    for _ in range(rounds):
        scores = features @ emission
        forward, backward = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        forward[:, 0] = scores[:, 0]
        for i in range(1, length):
            step = np.logaddexp.reduce(forward[:, i - 1, :, None] + transition, axis=1) + scores[:, i]
            forward[:, i] = np.where(real[:, i, None], step, forward[:, i - 1])
        for i in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(transition + (backward[:, i + 1] + scores[:, i + 1])[:, None, :], axis=2)
            backward[:, i] = np.where(real[:, i + 1, None], step, 0.0)
        z = np.logaddexp.reduce(forward[:, -1], axis=1)
        single = np.exp(np.minimum(0, forward + backward - z[:, None, None])) * real[..., None]
        pairs = forward[:, :-1, :, None] + transition + (scores + backward)[:, 1:, None, :] - z[:, None, None, None]
        expected = (np.exp(np.minimum(0, pairs)) * real[:, 1:, None, None]).sum((0, 1))
        grad_e = np.einsum("nlf,nla->fa", features, gold - single) / total - 1e-4 * emission
        grad_t = (gold_pairs - expected) / total - 1e-4 * transition
        speed_e, speed_t = 0.9 * speed_e + grad_e, 0.9 * speed_t + grad_t
        emission, transition = emission + speed_e, transition + speed_t
    return LineModel(emission, transition)


def train_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Learns from ``docs`` (doc_id, text) with a ``quality`` of 0 or 1 in
    ``labels``: lines of a poor document are boilerplate, and so are lines of a
    good one that three or more good training documents share. Without any
    labelled document every line counts as content."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("quality", _line_table(F.col("text")).alias("lines")).select("quality", "lines.*").collect()
    width = len(line_features("", False))
    texts = sorted((quality, hashes, features) for quality, hashes, features in rows if hashes)
    if not texts:
        return LineModel(np.zeros((width, 2)), np.zeros((2, 2)))
    shared = Counter(line for quality, hashes, _ in texts if quality for line in set(hashes))
    pieces = []
    for quality, hashes, features in texts:
        own, target = np.array(features).reshape(-1, width), [int(not quality or shared[line] > 2) for line in hashes]
        pieces += [(own[i : i + TRAINING_LINES], target[i : i + TRAINING_LINES]) for i in range(0, len(hashes), TRAINING_LINES)]
    sizes = np.array([len(target) for _, target in pieces])
    features = np.zeros((len(pieces), sizes.max(), len(line_features("", False))))
    targets = np.zeros((len(pieces), sizes.max()), int)
    for i, (own, target) in enumerate(pieces):
        features[i, : len(target)] = own
        targets[i, : len(target)] = target
    return fit_line_model(features, targets, sizes)


def _line_table(text: Column) -> Column:
    """A struct for each text: a hash of every line with words, and all their
    features in a row."""

    @arrow_udf("struct<hashes:array<long>,features:array<double>>")
    def compute(texts: pa.Array) -> pa.Array:
        lines = [[line for line in (text.as_py() or "").split("\n") if line.split()] for text in texts]
        hashes = [[xxhash.xxh64_intdigest(line, 0) - (1 << 63) for line in own] for own in lines]
        features = [_features(own).ravel() if own else [] for own in lines]
        columns = [pa.array(hashes, pa.list_(pa.int64())), pa.array(features, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["hashes", "features"])

    return compute(text)


def _features(lines: list[str]) -> np.ndarray:
    seen: set[str] = set()
    return np.array([line_features(line, line in seen or seen.add(line) is not None) for line in lines])


def assess(text: str | None, model: LineModel) -> tuple:
    """The counts, the content share and the verdict of one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    n = len(words)
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n
    share = 0.0
    if lines:
        sizes = np.array([len(line.split()) for line in lines])
        share = float(sizes[model.labels(_features(lines)) == 0].sum() / max(1, sizes.sum()))
    return (
        n,
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        share,
        failed,
        not failed and share >= MIN_CONTENT_SHARE,
    )


def line_quality(text: Column, model: LineModel) -> Column:
    """A struct for each text: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, content_share, base_failed and kept."""
    names = [field.split()[0] for field in _REPORT.split(", ")]

    @arrow_udf(f"struct<{', '.join(f.replace(' ', ':', 1) for f in _REPORT.split(', '))}>")
    def report(texts: pa.Array) -> pa.Array:
        columns = zip(*(assess(text.as_py(), model) for text in texts))
        types = [pa.int64()] * 5 + [pa.float64(), pa.bool_(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return report(text)
