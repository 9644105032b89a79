"""Credentials in texts, with a random forest that removes false positives.

One scan collects every long run of key characters with a digit in it, whatever is assigned to
the name of a credential, passwords in URLs and whole private keys, together with the text around
them. Most such candidates are no secrets: addresses, numbers, checksums, paths.
A random forest separates them by length, character transitions, how much of the candidate
is made of ordinary words, path marks and the neighbouring words. It is trained on labelled
findings; :func:`labelled` takes them from the candidates themselves, where a provider's
prefix, an assignment to a credential name, or an unmistakable other use settles the matter.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.batches import slices
from skyrank.llm.staging import kept_for_now

KEY = r"[A-Za-z0-9+/_.\-]"
CANDIDATE = re.compile(rf"(?<!{KEY})(?={KEY}*?[0-9]){KEY}{{16,}}+={{0,2}}")
NAMES = r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth)"
#: A value after a credential's name: quoted, inside a URL's query, or up to the next space.
ASSIGNED = re.compile(rf"""(?i)(?:(?<=[?&])[\w.\-]*?{NAMES}=(?P<query>[^\s&#"'<>]+)
    |{NAMES}["'\]]{{0,2}}\s{{0,8}}(?:(?:[:=]=?>?|:=)\s{{0,8}})?(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)')
    |{NAMES}["'\]]{{0,2}}\s{{0,8}}(?:[:=]=?>?|:=)\s{{0,8}}(?P<bare>[^\s"'`<>({{\[=][^\s"'`<>]*))""", re.VERBOSE)
#: Without one of these, in small letters, a text has no credential's name, and the costly search for values is left out.
NAMED = re.compile(r"token|secret|passw|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth")
#: Marks that close a sentence or a bracket after an unquoted value and are no part of it.
CLOSING = ",;.)]}"
IN_URL = re.compile(r"://[^\s:/@\"'<>]*:(?P<login>[^\s/\"'<>]+)(?=@)")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*-----END [A-Z ]*PRIVATE KEY-----|(?:(?:\s|\\n)*[A-Za-z0-9+/=]{16,})+)")
AROUND = 32
#: How keys of well-known providers begin.
PREFIXES = r"^(-----BEGIN |AKIA|ASIA|AIza|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|SG\.|npm_|eyJ)"
#: Names that credentials are assigned to, and names of values that only look like them.
CREDENTIAL = rf"(?i){NAMES}\W{{0,20}}$"
LOGIN = r"://[^\s:/@]*:$"
CHECKSUM = r"(?i)(sha-?\d*|md5|checksum|digest|commit|revision|etag|uuid|guid)\W{0,6}$"
#: Values that stand for something else: constants, variables, calls, placeholders, paths in small letters.
REFERENCE = (r"^(?i:none|null|nil|true|false|undefined|str|string)$|^[$%]?[({<]|^\$[A-Za-z_]+$|^\*+$|^[A-Za-z_]+([.][A-Za-z_]+)*[(\[]"
             r"|^[a-z_]+([.][a-z_]+)+$|^[a-z0-9_.~\-]*/[a-z0-9_.~/\-]*$|^\w+://")
MASK = "[SECRET]"


def spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text begin and end, in order; of two that overlap, the more specific form counts."""
    found = [m.span() for m in KEY_BLOCK.finditer(text)]
    named = NAMED.search(text.lower().replace("\u017f", "s"))
    for pattern in (IN_URL, ASSIGNED, CANDIDATE) if named else (IN_URL, CANDIDATE):
        taken, at = sorted(found), 0
        for m in pattern.finditer(text):
            start, end = m.span(m.lastgroup or 0)
            if m.lastgroup == "bare":
                end = max(start + 1, start + len(m["bare"].rstrip(CLOSING)))
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                found.append((start, end))
    return sorted(found)


def in_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    """A candidate with the text just before and after it."""
    return text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start`` (in characters), ``value``, and the text just ``before`` and ``after``, per candidate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            rows = [(key, start, *in_context(text, start, end))
                    for key, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()) if text
                    for start, end in spans(text)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "start", "value", "before", "after"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, value string, before string, after string")


def labelled(found: DataFrame) -> DataFrame:
    """Candidates whose nature is plain, with ``label``: 1 for secrets, 0 for anything else.

    A credential's name directly before a value outweighs slashes in it and a URL around it. A
    value of letters alone is left open unless it is a word of a sentence.
    """
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    named = before.rlike(CREDENTIAL)
    word = before.rlike(r":\s+$") & value.rlike(r"^[A-Za-z][a-z'-]*$") & after.rlike(r"^[,;.]?\s+[a-z]")
    other = before.rlike(r"@$") | value.rlike(r"^[0-9.\-+]+$") | before.rlike(CHECKSUM) | before.rlike(r"://\S*$") | (F.instr(value, "/") > 0)
    refers = value.rlike(REFERENCE) | word
    secret = value.rlike(PREFIXES) | (before.rlike(LOGIN) & after.startswith("@") & ~refers) | (named & ~refers & value.rlike(r"[^A-Za-z_.\s-]"))
    return found.withColumn("label", F.when(secret, 1).when(refers | (other & ~named), 0)).where("label is not null")


def dictionary(found: DataFrame, least: int = 3, most: int = 20_000) -> list[str]:
    """The ``most`` frequent words of three letters and more in the text around all candidates, seen ``least`` times."""
    word = F.explode(F.expr(r"regexp_extract_all(lower(concat(before, ' ', after)), '\\b\\p{L}{3,}\\b', 0)"))
    counts = found.select(word.alias("word")).groupBy("word").count().where(F.col("count") >= least)
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def describe(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """The numbers that the forest sees of one candidate."""
    kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.isalpha() else "." for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1)
    covered = 0
    for run in re.findall(r"[a-z]{3,}", value.lower()):
        at = 0
        while at < len(run):
            n = next((n for n in range(min(12, len(run) - at), 2, -1) if run[at:at + n] in words), 0)
            covered += n
            at += n or 1
    names = [bool(re.search(p, before)) for p in (CREDENTIAL, CHECKSUM, r"[@/\\]$", r"[=:]\s*[\"']?$", LOGIN)]
    names += [bool(re.search(PREFIXES, value)), bool(re.search(REFERENCE, value))]
    return [len(value), changes, covered / len(value), kinds.count("d") / len(value), kinds.count("U") / len(value),
            len(set(value)) / len(value), sum(value.count(c) for c in "/.-"), *names, after[:1] in "\"'"]


@dataclass
class Forest:
    """Complete binary trees on thresholds; every leaf holds the share of secrets."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total / len(self.leaf)


def grow(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 6, seed: int = 11) -> Forest:
    """Trees on bootstrap samples, each split the purest of a random few features.

    One class only gives that class everywhere; no rows at all give 0.
    """
    inner, rng = 2 ** depth - 1, np.random.default_rng(seed)
    out = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees if len(y) else 0):
        stack = [(0, rng.integers(0, len(y), len(y)), 0.0)]
        while stack:
            node, rows, share = stack.pop()
            share = y[rows].mean() if len(rows) else share
            if node >= inner:
                out.leaf[t, node - inner] = share
                continue
            best, left = 1e-9, np.ones(len(rows), bool)
            for f in rng.choice(x.shape[1], 4, replace=False) if 0 < share < 1 and len(rows) > 1 else ():
                order = np.argsort(x[rows, f], kind="stable")
                v, ones = x[rows[order], f], np.cumsum(y[rows[order]])[:-1]
                n = np.arange(1, len(rows))
                rest = ones[-1:] + y[rows[order[-1]]] - ones
                # Sum of squared class shares, weighted by rows: largest for the purest split.
                pure = ones ** 2 / n + (n - ones) ** 2 / n + rest ** 2 / (len(rows) - n) + (len(rows) - n - rest) ** 2 / (len(rows) - n)
                gain = np.where(v[1:] > v[:-1], pure - len(rows) * (share ** 2 + (1 - share) ** 2), 0)
                if len(gain) and gain.max() > best:
                    cut = int(gain.argmax())
                    best, out.feature[t, node], out.threshold[t, node] = gain[cut], f, (v[cut] + v[cut + 1]) / 2
                    left = x[rows, f] <= out.threshold[t, node]
            stack += [(2 * node + 1, rows[left], share), (2 * node + 2, rows[~left], share)]
    return out


class Judge:
    """A trained forest with the dictionary that it needs. Values of over ``max_chars`` characters are not learned from."""

    def __init__(self, found: DataFrame, findings: DataFrame | None, per_class: int, max_chars: int = 10_000):
        known = (labelled(found) if findings is None else findings).select("value", "before", "after", "label").distinct()
        known = known.where(F.length("value") <= max_chars)
        order = F.xxhash64("value", "before"), "value", "before", "after"
        train = [r for label in (0, 1) for r in known.where(F.col("label") == label).orderBy(*order).limit(per_class).collect()]
        self.words = frozenset(dictionary(found))
        self.forest = grow(self.features((r.value, r.before, r.after) for r in train), np.array([r.label for r in train], float))

    def features(self, rows: Iterable[tuple[str, str, str]]) -> np.ndarray:
        return np.array([describe(*r, self.words) for r in rows], float)

    def score(self, rows: list[tuple[str, str, str]]) -> np.ndarray:
        """The forest's share of votes for a secret, for each value with the text before and after it."""
        return self.forest.score(self.features(rows)) if rows else np.zeros(0)


def trained(found: DataFrame, findings: DataFrame | None, per_class: int) -> Judge:
    """A judge for the candidates ``found``, which are on disk only while it learns."""
    with kept_for_now(found, "secret-candidates") as rows:
        return Judge(rows, findings, per_class)


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: DataFrame | None = None,
         per_class: int = 2000, threshold: float = 0.5) -> DataFrame:
    """The secrets in all whole texts: ``doc_id``, ``start``, ``value`` and the forest's ``score``.

    Values of any length count after a credential's name with ``=``, ``:`` or a quote, and as a URL's
    password; elsewhere a key has 16 characters or more, one of them a digit.

    ``findings`` (``value``, ``before``, ``after``, ``label``) train the forest, at most ``per_class`` of a
    class; by default they come from the corpus itself (:func:`labelled`). Null and empty texts
    have no candidates, repeated rows are reported each time, other columns are ignored.
    """
    found = candidates(docs, id_col, text_col)
    judge = trained(found, findings, per_class)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = judge.score(list(zip(*(b.column(c).to_pylist() for c in ("value", "before", "after")))))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("start"), b.column("value"), pa.array(scores)],
                                             ["doc_id", "start", "value", "score"])

    return found.mapInArrow(run, "doc_id long, start long, value string, score double").where(F.col("score") >= threshold)


def masked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: DataFrame | None = None,
           per_class: int = 2000, threshold: float = 0.5, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows, columns and other characters stay.

    Null and empty texts stay as they are; an empty table gives an empty table.
    """
    judge = trained(candidates(docs, id_col, text_col), findings, per_class)

    def clean(text: str | None) -> str | None:
        found = spans(text or "")
        scores = judge.score([in_context(text, *span) for span in found])
        for (start, end), score in reversed(list(zip(found, scores))):
            if score >= threshold:
                text = text[:start] + mask + text[end:]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_col):
            at = b.schema.get_field_index(text_col)
            yield b.set_column(at, b.schema.field(at), pa.array(map(clean, b.column(at).to_pylist()), b.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
