"""Find personal data by fixed patterns and by a conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers that
are written in full.  The random field reads each text as a chain of words
described by their shape (digits, letters, marks, length) and by cue words, and
adds what the patterns miss: phone numbers without a country code, spelled-out
addresses, and passwords and keys.  It is trained on ``LABELLED``, a small table
of marked lines, and decoded by Viterbi for many texts at once; words that no
neighbour could turn into personal data are settled beforehand, which leaves
the result as it is.  A span must also hold what its kind cannot do without, such
as the digits of a phone number.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import crf
from .tables import read
from .words import NON_SPACE, blocks, split_words, text_bytes

KINDS = ["email", "ip", "card", "phone", "secret"]
_FOUND = [None, "phone", "secret", "email"]

#: Invented lines; {kind|words} marks personal data.
LABELLED = """
call me at {phone|(555) 010-2233} before noon
phone: {phone|555-010-7788} or write a letter
my number is {phone|0555 010 4411} if you are late
tel {phone|(020) 5550 1234}, ask for the desk
fax {phone|555.010.9911} and wait
the office {phone|+1 (555) 010-3344} opens at 9
reach us: {phone|+44 20 5550 1199}.
mobile {phone|0555-0104422} only in the evening
write to {email|anna at example dot com} today
mail {email|j.doe at mail dot example dot org} please
contact {email|info at example dot net}
send it to {email|someone@example} soon
{secret|password=ab12cd34ef56ab} was in the log
the line said {secret|password=9f8e7d6c5b4a39281f} and more
set token = {secret|"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"} first
secret: {secret|Zx81kQ0pLm22} is old
api_key={secret|7c6b5a4938271605f4e3d2c1}
with token = {secret|"ffeeddccbbaa99887766554433221100aabbccdd"} it ran
login with {secret|passwd:hunter2hunter2} now
in 1998 we sold 250 of them for 12.50 each
version 2.0.1 came out on 12-05-2021 at 10:30
pages 12-18 and 40-44 of volume 3
look at the dot on the map
he was at home and they met at noon
the price is 1,299.00 or 15% less
see section 4.2 (and table 7) for a list
a well-known state-of-the-art method, e.g. this one
it cost 3000000 in 2010 and 4500000 in 2015
http://www.example.com/page?id=12 is the page
order 20231105 of 7 items, 3 boxes
this is a plain line of words without numbers
note: the answer = yes, or no
x = 12 and y = 40, so x + y = 52
the token was lost and the password forgotten
room 12 (second floor) at 4 pm
+++ news +++ the end ###
isbn 978-0-00-000000-2 in print
"""

#: Invented passages, so that long runs of plain words stay plain and spans end where they should.
PASSAGES = """
The village lies at the end of a long valley, and for most of the year nothing much happens there. In spring the river rises, the
children look at the boats. Write to {email|mia at post dot example dot org} now and somebody always says that it was higher when they were young. People meet at the market, buy bread and
cheese, talk about the weather and go home before it gets dark. When the road was closed last winter they waited for nine days.
Das kleine Haus steht seit vielen Jahren leer, und niemand weiß genau, wem es gehört. Im Sommer spielen die Kinder im Garten, im Winter
liegt dort hoher Schnee. Manchmal kommt {email|kai at web dot example dot de} ein alter Mann vorbei, bleibt am Zaun stehen und schaut lange auf die dunklen Fenster, bevor er
langsam weitergeht und hinter der nächsten Ecke verschwindet, ohne sich noch einmal umzusehen oder jemandem etwas zu sagen.
Chaque matin elle traversait le pont pour aller travailler, et chaque soir elle revenait par le même chemin, un peu plus lentement. Les
voisins {email|luc at mail dot example dot fr} la saluaient, elle leur répondait toujours avec un sourire, puis elle montait les escaliers, ouvrait la fenêtre et regardait les
toits de la ville pendant que le thé refroidissait sur la table de la cuisine et que les cloches sonnaient au loin.
En aquel pueblo todos conocían la historia del molino, aunque cada uno la contaba de otra manera. Unos decían que lo había construido un
hombre rico, otros {email|ana at correo dot example dot es} que siempre había estado allí, junto al río, mucho antes de que llegaran las primeras familias con sus animales, sus
canciones y sus costumbres, y nadie tenía prisa por saber cuál de todas esas versiones era la verdadera.
"""

# Spans of more words than this are not taken for one address, number or secret.
LONGEST = 12

_CUES = [["phone", "tel", "call", "fax", "mobile", "number"], ["password", "token", "secret", "key", "="],
         ["at"], ["dot"]]
_CUE_HASHES = [split_words(pa.array([w + end for w in words for end in ("", ":")]), NON_SPACE).hash for words in _CUES]
# How many values each part of a word's shape has: digits, letters, the marks "=:", "()+", "-", "." and "@",
# length, and cue.
_SIZES = (6, 3, 2, 2, 2, 2, 2, 2, len(_CUES) + 1)
_MARKS = ["=:", "()+", "-", ".", "@"]
_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32 >= 97) & (_BYTE | 32 <= 122)) | (_BYTE >= 128)
# Byte counts in fields of 16 bits.
_COUNTS = [sum(t.astype(np.uint64) << np.uint64(16 * i) for i, t in enumerate(tables)) for tables in (
    [(_BYTE >= 48) & (_BYTE <= 57), _LETTER, np.isin(_BYTE, [61, 58]), np.isin(_BYTE, [40, 41, 43])],
    [_BYTE == 45, _BYTE == 46, _BYTE == 64])]


def word_shapes(words) -> np.ndarray:
    """The shape of every word as one number; words of 65,536 bytes or more are plain."""
    counts = []
    for table, fields in zip(_COUNTS, (4, 3)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[words.data], dtype=np.uint64)])
        packed = sums[words.end] - sums[words.start]
        counts += [(packed >> np.uint64(16 * i)) & np.uint64(0xFFFF) for i in range(fields)]
    size = words.end - words.start
    parts = [np.searchsorted([1, 3, 5, 9, 13], counts[0], "right"), np.searchsorted([1, 3], counts[1], "right"),
             *(c > 0 for c in counts[2:]), size >= 16]
    cue = np.zeros(len(size), np.int64)
    for i, known in enumerate(_CUE_HASHES):
        cue[np.isin(words.hash, known)] = i + 1
    shape = np.zeros(len(size), np.int64)
    for part, n in zip([*parts, cue], _SIZES):
        shape = shape * n + part
    shape[size > 0xFFFF] = 0
    return shape


def _shape_features() -> np.ndarray:
    """Binary features of every shape: each part's value, and digits with letters."""
    parts = np.stack(np.unravel_index(np.arange(np.prod(_SIZES)), _SIZES), axis=1)
    columns = [np.eye(n)[parts[:, i]] for i, n in enumerate(_SIZES)]
    return np.concatenate([*columns, np.eye(18)[parts[:, 0] * 3 + parts[:, 1]]], axis=1)


@lru_cache(maxsize=1)
def trained() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each label for every shape, transitions, and the shapes that are surely plain."""
    table, sequences, labels = _shape_features(), [], []
    passages = PASSAGES.strip().splitlines()
    for line in [*LABELLED.strip().splitlines(), *(" ".join(passages[i:i + 3]) for i in range(0, len(passages), 3))]:
        plain, marks = "", []
        for piece in re.split(r"(\{[^}]*\})", line):
            kind, _, text = piece[1:-1].partition("|") if piece[:1] == "{" else ("", "", piece)
            if kind:
                marks.append((len(plain), len(plain) + len(text), _FOUND.index(kind)))
            plain += text
        words = split_words(pa.array([plain]), NON_SPACE)
        sequences.append(table[word_shapes(words)])
        labels.append(np.array([next((k for a, b, k in marks if s < b and e > a), 0)
                                for s, e in zip(words.start, words.end)]))
    model = crf.fit(sequences, labels, len(_FOUND))
    scores = table @ model.weights
    return scores, model.transitions, crf.surely_outside(scores, model.transitions)


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so the look-behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find, in order."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


_SPELLED_OUT = re.compile(r"@|\bat\b.*\bdot\b", re.S | re.I)
_SECRET = re.compile(r"(?=[^\s0-9]*[0-9])(?=[^\sA-Za-z]*[A-Za-z])\S{8}")


def is_anchored(kind: str, piece: str) -> bool:
    """Whether a piece of text holds what every span of its kind must hold."""
    if len(piece.split()) > LONGEST:
        return False
    if kind == "phone":
        return 7 <= sum(c in "0123456789" for c in piece) <= 15
    return bool((_SPELLED_OUT if kind == "email" else _SECRET).search(piece))


def chain_spans(texts: pa.Array, model) -> dict[int, list[tuple[int, int, int]]]:
    """(kind, start, end) of what the random field finds, by text."""
    scores, transitions, plain = model
    words = split_words(texts, NON_SPACE)
    shapes = word_shapes(words)
    open_ = np.flatnonzero(~plain[shapes])
    if not len(open_):
        return {}
    breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(words.row[open_]) > 0)) + 1
    labels = crf.decode(scores[shapes[open_]], np.concatenate([[0], breaks, [len(open_)]]), transitions)
    begins = np.zeros(len(open_), bool)
    begins[0] = True
    begins[breaks] = True
    begins[1:] |= labels[1:] != labels[:-1]
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(open_)) - 1
    at, out, points = text_bytes(texts)[1], {}, {}
    for i, j in zip(first[labels[first] > 0], last[labels[first] > 0]):
        row = int(words.row[open_[i]])
        if row not in points:
            points[row] = np.cumsum((words.data[at[row]:at[row + 1]] & 0xC0) != 0x80)
        start, end = words.start[open_[i]] - at[row], words.end[open_[j]] - at[row]
        out.setdefault(row, []).append((KINDS.index(_FOUND[labels[i]]), int(points[row][start]) - 1, int(points[row][end - 1])))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every text.

    Returns one row per row of ``docs``: ``id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, what the patterns found; ``base``, those spans
    as ``kind:start:end`` in characters, joined by commas; and ``spans``, the
    same with what the random field adds outside of them.  Null counts as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    model = trained()

    def search(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                texts = part.column("text")
                more = chain_spans(texts, model)
                rows = []
                for i, text in enumerate(texts.to_pylist()):
                    base = pattern_spans(text or "")
                    added = [x for x in more.get(i, []) if is_anchored(KINDS[x[0]], text[x[1]:x[2]])
                             and all(x[2] <= b or x[1] >= e for _, b, e in base)]
                    found = _joined(base)
                    rows.append((*(sum(k == n for k, _, _ in base) for n in range(4)), found,
                                 _joined(base + added) if added else found))
                columns = [pa.array(c, pa.int64() if n < 4 else pa.string()) for n, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns],
                                                 ["id", "n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        search, f"id {kind}, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
        F.sha2("base", 256).alias("base_sha256"), "spans")
