"""Find secrets in text: known credential shapes, and strings that look random.

Known shapes are matched by pattern. Every other long unbroken string is put to
a battery of randomness tests in its inferred encoding. A string counts as a
secret if it passes as random and if ordinary writing would hardly ever have such
character pairs and such a mix of cases and digits; the bar for "hardly ever" is
set by controlling the share of false discoveries separately for each class of
lengths.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stellate.llm.text import utf8, written

# Shapes in the order in which spans at the same start are listed.
ASSIGNMENT = re.compile(
    rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(rb"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
_KEYWORDS = (b"pass", b"secret", b"token", b"api")

# Each encoding with its alphabet in digit order.
ENCODINGS = (
    ("decimal", b"0123456789"),
    ("hex", b"0123456789abcdef"),
    ("hex", b"0123456789ABCDEF"),
    ("base32", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", b"0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base36", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
EQUAL_DIGITS = 0.20  # chance that two digits of an ordinary number are equal
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{16,}")
LENGTH_CLASSES = (16, 20, 24, 32, 48, 64, 128)  # shortest length of each class
RANDOM_P = 0.001  # a string less random than this is no candidate for a key
BIN = 0.05  # width of the p-value bins, in powers of ten
MOST_BINS = 600

# Frequent words of several languages and of technical names; their letter pairs
# stand for those of ordinary writing.
_WORDS = """
the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were
when we there can an your which their said if do will each about how up out them then she many some so these would other
into has more her two like him see time could no make than first been its who now people my made over did down only way
find use may water long little very after words called just where most know get through back much before go good new
write our used me man too any day same right look think also around another came come work three word must because does
part even place well such here take why things help put years different away again off went old number great tell men
say small every found still between name should home big give air line set own under read last never us left end along
while might next sound below saw something thought both few those always looked show large often together asked house
world going want school important until form food keep children feet land side without boy once animals life enough
government development international organization information university responsibility understanding environment
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein
wurde sei prozent hatte kann gegen vom können schon wenn habe seine mark ihre dann unter wir soll ich eines jahr zwei
gesellschaft entwicklung wirtschaft verantwortlichkeit geschwindigkeit bundesregierung versicherung möglichkeiten
zwischen schließlich wissenschaft ausbildung schwierigkeiten arbeit straße pflicht kampf jetzt rechts heizung
le la les de et un une que qui dans pour pas sur plus par avec tout mais nous vous comme être fait sont aussi leur bien
deux même elle où ces sans peut entre après temps toujours aujourd travail gouvernement développement beaucoup monde
el los las que del se por con para una su como más pero sus este entre cuando muy sin sobre también hasta hay donde
quien desde todo durante todos uno les contra otros ese eso ante ellos esto antes algunos nuevo trabajo desarrollo
di che il non sono una della per gli anche come più questo nella essere stato tutto città degli voor het een van niet
zijn maar ook naar deze worden heeft wordt não uma com mais como mas foi ele das tem seu sua muito quando ação
abstract access account action adapter address admin agent api app application archive array assets async auth backup
base batch bean binary block blog body boolean browser buffer build button bytes cache callback catalog category channel
check class client cloud code collection column command common component config connection console container content
context controller converter cookie core count create current data database date debug default delete dependency deploy
detail device dialog directory display document domain download driver dynamic editor element email enable encoding
engine entity entry error event exception export express factory feature field file filter folder font format frame
function gallery gateway generator get github global graph group handler hash header history hook host html http https
icon image images img import include index init input install instance interface internal item java javascript job json
key label language layout library license link linux list listener loader local location log login lock main manager map
mapper master message metadata method migration mock model module monitor network node object option order output package
page param parser patch path payload pdf permission php platform player plugin pointer policy post preview process
processor product profile project property protocol provider proxy public python query queue random record reference
register release remote render report repository request resolver resource response result role root route router rule
runtime schedule schema script search security select serializer server service session setting shared singleton size
socket sort source spring sql stack standard start state static status storage store stream string style support switch
sync system table tag target task template test text thread token tool transaction transform translation type update
upload url user util utils validation value variable vector version video view virtual web widget window worker wrapper
www xml yaml zip
"""
# Shares of what follows in ordinary names, numbers and paths: a small letter, a
# capital, a digit or a sign, after each of these, after a capital run and at the start.
_FOLLOWING = {
    "small": (0.90, 0.04, 0.02, 0.04),
    "capital": (0.75, 0.17, 0.04, 0.04),
    "capitals": (0.04, 0.88, 0.03, 0.05),
    "digit": (0.04, 0.04, 0.80, 0.12),
    "sign": (0.50, 0.18, 0.25, 0.07),
    "start": (0.50, 0.30, 0.15, 0.05),
}


def normal_tail(z: float) -> float:
    """Chance of a standard normal value above ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def evenness(codes: list[int], size: int) -> float:
    """Chi-squared statistic of uniform use of ``size`` symbols."""
    counts = [0] * size
    for c in codes:
        counts[c] += 1
    return size / len(codes) * sum(c * c for c in counts) - len(codes)


def randomness(codes: list[int], size: int) -> float:
    """Chance that random symbols look less random: uniformity, runs and lag-1 correlation.

    The three tests' smallest p-value, corrected for having taken three.
    """
    n = len(codes)
    uniform = (evenness(codes, size) - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    high = [c >= size // 2 for c in codes]
    ups = sum(high)
    downs = n - ups
    if not ups or not downs:
        return 0.0
    expected = 1 + 2 * ups * downs / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = sum(codes) / n
    variance = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / variance if variance else 1.0
    tails = (
        normal_tail(uniform),
        2 * normal_tail(abs(runs - expected) / math.sqrt(spread)) if spread > 0 else 1.0,
        2 * normal_tail(abs(serial + 1 / n) * math.sqrt(n)),
    )
    return min(1.0, 3 * min(tails))


def _kind(c: str) -> int:
    """Place of a character's kind in the rows of ``_FOLLOWING``."""
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _pair_costs() -> dict[str, dict[int, dict[int, float]]]:
    """-ln of the chance of a character in ordinary writing, by the kind and the character before it."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    counts = {a: dict.fromkeys(letters, 0.3) for a in (" ", *letters)}
    for word in _WORDS.split():
        for a, b in zip(" " + word, word):
            if a in counts and b in letters:
                counts[a][b] += 1
    signs = "+/-_"
    symbols = letters + letters.upper() + "0123456789" + signs
    costs: dict[str, dict[int, dict[int, float]]] = {}
    for state, shares in _FOLLOWING.items():
        costs[state] = {}
        for a in " " + symbols:
            row = costs[state][ord(a)] = {}
            for b in symbols:
                kind = _kind(b)
                if kind >= 2:
                    chance = 1 / (10 if kind == 2 else len(signs))
                else:  # a capital after a small letter starts a word
                    after = counts[a.lower() if a.isalpha() and not (a.islower() and b.isupper()) else " "]
                    chance = after[b.lower()] / sum(after.values())
                row[ord(b)] = -math.log(shares[kind] * chance)
    return costs


_COSTS = _pair_costs()
_STATES = {ord(c): ("small", "capital", "digit", "sign")[_kind(c)] for c in ENCODINGS[-1][1].decode()}


def pair_p(token: bytes, size: int) -> float:
    """Bound on the chance that ordinary writing looks as much like random symbols as ``token``.

    The likelihood of ``size`` equally likely symbols over that of ordinary
    writing exceeds x in at most one of x ordinary strings; trying all encodings
    multiplies that by their number.
    """
    state, before, cost = "start", 32, 0.0
    for c in token:
        cost += _COSTS[state][before][c]
        follows = _STATES[c]
        state = "capitals" if follows == "capital" and state in ("capital", "capitals") else follows
        before = c
    return min(1.0, len(ENCODINGS) * math.exp(min(0.0, len(token) * math.log(size) - cost)))


def ordinary_p(token: bytes) -> float | None:
    """Chance that ordinary writing looks as random as ``token``; None if it is no random string.

    Numbers have no telling pairs or mix, so they are judged by how evenly their
    digits are spread.
    """
    for encoding, alphabet in ENCODINGS:
        if not token.translate(None, alphabet):
            break
    else:
        return None
    size, n = len(alphabet), len(token)
    codes = [alphabet.index(c) for c in token]
    if randomness(codes, size) < RANDOM_P:
        return None
    if encoding != "decimal":
        return pair_p(token, size)
    # Equal pairs among n digits: their mean and spread in ordinary numbers.
    pairs = n * (n - 1) / 2
    equal = ((evenness(codes, size) + n) * n / size - n) / 2
    return normal_tail((pairs * EQUAL_DIGITS - equal) / math.sqrt(pairs * EQUAL_DIGITS * (1 - EQUAL_DIGITS)))


def base_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) byte spans of the known shapes, ordered by start, then kind."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        spans += [(*m.span(), 0) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 12]
    if b"AKIA" in text:
        spans += [(*m.span(), 1) for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX_RUN.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _in_characters(text: bytes, spans: list[tuple]) -> list[tuple]:
    """The same spans counted in code points."""
    if text.isascii():
        return spans
    places, at, chars = {}, 0, 0
    for place in sorted({p for s in spans for p in s[:2]}):
        chars += len(text[at:place].decode("utf-8", "replace"))
        places[place], at = chars, place
    return [(places[s[0]], places[s[1]], *s[2:]) for s in spans]


def scan(text: bytes) -> tuple[list[tuple], list[tuple]]:
    """Base spans, and (start, end, length class, p-value bin) of possible random strings elsewhere."""
    base = base_spans(text)
    tested, next_, covered = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while next_ < len(base) and base[next_][0] < end:  # both lists are in order of their starts
            covered = max(covered, base[next_][1])
            next_ += 1
        if covered > start:
            continue
        p = ordinary_p(m[0])
        if p is not None:
            bin_ = min(MOST_BINS, int(-math.log10(max(p, 1e-300)) / BIN))
            tested.append((start, end, bisect_right(LENGTH_CLASSES, end - start) - 1, bin_))
    together = _in_characters(text, [*base, *tested]) if base or tested else []
    return together[: len(base)], together[len(base) :]


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
_TESTED = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length_class", pa.int32()), ("bin", pa.int32())])


def discovery_bars(tested: DataFrame, false_share: float) -> dict[int, int]:
    """Least bin to report in each length class (Benjamini-Hochberg over binned p-values).

    ``tested`` has one row per tested string. Only counts per class and bin,
    a fixed number at most, reach the driver.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in tested.groupBy("length_class", "bin").count().collect():
        counts.setdefault(r["length_class"], {})[r["bin"]] = r["count"]
    bars = {}
    for length_class, bins in counts.items():
        total, reached = sum(bins.values()), 0
        bars[length_class] = MOST_BINS + 1
        for bin_ in sorted(bins, reverse=True):
            reached += bins[bin_]
            if 10 ** (-bin_ * BIN) * total <= false_share * reached:
                bars[length_class] = bin_
    return bars


def find_secrets(docs: DataFrame, false_share: float = 0.001, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``base`` and ``spans`` of every whole text: arrays of (start, end, kind).

    Ends are exclusive and positions count code points. ``spans`` adds the
    random strings to ``base``; kinds number ``KINDS``. A null or empty text
    has empty arrays; repeated rows each get their own.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(t) for t in utf8(batch.column(1))]
            base = [[dict(zip(("start", "end", "kind"), s)) for s in b] for b, _ in found]
            tested = [[dict(zip(("start", "end", "length_class", "bin"), s)) for s in t] for _, t in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, pa.list_(_SPAN)), pa.array(tested, pa.list_(_TESTED))],
                [id_col, "base", "tested"],
            )

    selected = docs.select(id_col, "text")
    kind = selected.schema[id_col].dataType.simpleString()
    span = "start: bigint, end: bigint, kind: int"
    scanned = written(
        selected.mapInArrow(
            find,
            f"`{id_col}` {kind}, base array<struct<{span}>>,"
            " tested array<struct<start: bigint, end: bigint, length_class: int, bin: int>>",
        ),
        "secret-scan",
    )
    bars = discovery_bars(scanned.select(F.explode("tested").alias("t")).select("t.*"), false_share)
    bar = F.array(*(F.lit(bars.get(c, MOST_BINS + 1)) for c in range(len(LENGTH_CLASSES))))
    random = F.transform(
        F.filter("tested", lambda t: t["bin"] >= F.element_at(bar, t["length_class"] + 1)),
        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(KINDS.index("random")).alias("kind")),
    )
    by_start = F.array_sort(F.transform(F.concat("base", random), lambda s: F.struct(s["start"], s["kind"], s["end"])))
    spans = F.transform(by_start, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return scanned.select(id_col, "base", spans.alias("spans"))
