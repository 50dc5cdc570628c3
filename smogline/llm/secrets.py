"""Find credentials in texts: fixed patterns, and a tagger for what they miss.

The tagger is a linear-chain conditional random field. It tags tokens as the
beginning, inside or outside of a secret from their shape, how usual their
letters are in the corpus, the words around them and what kind of text they
stand in, and is decoded by Viterbi.
Secrets hold no white space, so every run of ``LEAST`` or more other characters
is a chain of its own, whatever it is made of. What a run's own text adds to the
scores is worked out once per task, for all new runs of a batch at a time, and used
again where the run comes back.

It learns in at most ``2 * TRAIN_ROWS`` documents, none of them over ``TRAIN_CHARS``
characters, from the patterns' own
findings, in half of the cases without the word that gave the secret away, and
from invented secrets of other kinds put between the documents' words. All
findings of the patterns stay; the tagger adds spans that don't overlap them.

Null and empty texts have no secrets, and an empty table gives an empty result.
Repeated rows give equal results. Texts of any length are scanned whole. Spans
count code points and end exclusively.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import draw, per_document
from smogline.llm.hashing import LOWER, Slices, mix, text_buffer

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ASSIGNED = ("passw", "secret", "token", "api")  # one of these is in all that ASSIGN finds
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST = 8
RUN = re.compile(r"\S+")
TOKEN = re.compile(r"[A-Za-z0-9\u00C0-\u1FFF\u3000-\U0010FFFF]+|\S")
SETTING = re.compile(r"^[ \t]*[\w.\"'-]+[ \t]*[:=]", re.M)
TRAIN_ROWS, TRAIN_CHARS = 4_000, 100_000
INVENTED, ORDINARY = 4_000, 8_000  # examples to learn from, about
BUCKETS, OWN_BUCKETS = 1 << 17, 1 << 14  # the first ones for features of a run itself
LONGEST = 20  # tokens of a chain to learn from
MOST_RUNS, MOST_TOKENS = 300_000, 1_000_000  # that a task remembers
TELLING = dict.fromkeys("password passwd passphrase pwd secret token key api_key credential credentials login passwort kennwort contraseña passe".split())
TELLING_NAMES = np.sort([Slices(data).names(np.array([0]), np.array([len(data)]))[0] for data in (text_buffer(pa.array([w]))[0] for w in TELLING)])
SCHEMES = ("https", "postgres", "amqp", "ftp")
JOINTS = ("", "", ":", "=", "is", "is", "was", "ist", "es", "est")
LOOKALIKES = str.maketrans("aeios", "@3!0$")
OUT, BEGIN, IN = range(3)
#: Kinds of characters by their first byte in UTF-8. Signs are those that ``TOKEN`` takes one by one.
SIGN, DIGIT, LOW, CAPITAL = 0, 1, 2, 4
KIND = np.full(256, LOW, np.uint8)
KIND[[*range(0x80), 0xC2, 0xE2]] = SIGN
KIND[0x30:0x3A], KIND[0x41:0x5B], KIND[0x61:0x7B] = DIGIT, CAPITAL, LOW
HEX_DIGIT = np.isin(np.arange(256), list(b"0123456789abcdef"))
REDACTED = "[secret]"


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all findings of the fixed patterns."""
    low = text.lower()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(w in low for w in ASSIGNED) else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _name(word: str) -> str:
    """What a word counts as where it stands near a run."""
    bare = word.strip(string.punctuation).lower()
    if bare.isalpha():
        return bare
    return "0" if any(map(str.isdigit, bare)) else bare or word[:2]


def _buckets(names: list[str]) -> list[int]:
    return [OWN_BUCKETS + zlib.crc32(n.encode()) % (BUCKETS - OWN_BUCKETS) for n in names]


def _near(name: str) -> list[list[int]]:
    """Features of a run that has a word of this name one, two or three places before it, or right after it."""
    return [_buckets([f"{k} {name}", f"{'near' if k < 3 else 'next'} {name}"]) for k in range(4)]


def _file(text: str) -> list[int]:
    """Features of a whole text: how much of it is code, settings and digits."""
    lines = text.count("\n") + 1
    code = sum(map(text.count, "{}();=<>")) / max(1, len(text))
    settings, digits = len(SETTING.findall(text)) / lines, sum(map(text.count, string.digits)) / max(1, len(text))
    return _buckets([f"code {min(int(100 * code), 8)}", f"settings {int(4 * settings)}", f"digits {min(int(50 * digits), 8)}"])


def _triples(data: np.ndarray) -> np.ndarray:
    """The three bytes from each byte on as a number."""
    x = np.concatenate((data, [10, 10])).astype(np.int32)
    return x[:-2] << 16 | x[1:-1] << 8 | x[2:]


def _spread(values: list[np.ndarray]) -> np.ndarray:
    """Columns of small numbers as features, a bucket for each column and number."""
    table = np.stack(values, axis=1).astype(np.uint64) + (np.arange(len(values), dtype=np.uint64) << np.uint64(32))
    return (mix(table) % np.uint64(OWN_BUCKETS)).astype(np.int32)


def _sum(flags: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """How many of the flags are set from one place to another."""
    upto = np.concatenate(([0], np.cumsum(flags)))
    return lambda start, end: upto[end] - upto[np.minimum(start, end)]


def own_features(runs: list[str], usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each token of each run that follow from the run itself, and the number of its tokens.

    ``usual`` tells which letter triples are usual in the corpus.
    """
    data = np.frombuffer("\n".join([*runs, ""]).encode(), np.uint8)
    place = np.arange(len(data))
    lead = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, place, 0))
    kind, last = KIND[data[lead]], np.flatnonzero(data == 10)
    first = np.concatenate(([0], last[:-1] + 1))
    new = (lead == place) & (data != 10) & ((kind == SIGN) | (np.concatenate(([SIGN], kind[:-1])) == SIGN))
    start = np.flatnonzero(new)
    run = np.searchsorted(last, start)
    end, count = np.minimum(np.append(start[1:], len(data)), last[run]), np.bincount(run, minlength=len(runs))

    digits, low, capitals, signs = (_sum((kind == k) & (lead == place)) for k in (DIGIT, LOW, CAPITAL, SIGN))
    turns, hexes, odd = _sum((kind == DIGIT) != np.concatenate(([False], kind[:-1] == DIGIT))), _sum(HEX_DIGIT[data]), _sum(~usual[_triples(data)])

    def kinds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (digits(a, b) > 0) + 2 * (low(a, b) > 0) + 4 * (capitals(a, b) > 0)

    size, looks = end - start, kinds(start, end)
    sign = np.where(size == 1, data[start], 256 + looks)
    tokens = [8 * (np.minimum(size, 40) // 4) + looks, np.minimum(turns(start + 1, end), 6), 4 * digits(start, end) // size, hexes(start, end) == size, sign]

    bare = np.minimum(np.minimum.reduceat(np.where(kind != SIGN, place, len(data)), first), last)
    stop = np.maximum(np.maximum.reduceat(np.where(kind != SIGN, place + 1, 0), first), bare)
    looks, strange, length = kinds(bare, stop), odd(bare, np.maximum(stop - 2, bare)), stop - bare
    whole = [4 * looks + np.minimum(signs(bare, stop), 3), np.minimum(strange, 8), 8 * (5 * strange // np.maximum(length - 2, 1)) + looks]
    whole += [np.minimum(capitals(bare + 1, stop), 4), np.minimum(length, 48) // 4]

    names = Slices(LOWER[data]).names(start, end)
    known = np.minimum(np.searchsorted(TELLING_NAMES, names), len(TELLING_NAMES) - 1)
    says = np.where(TELLING_NAMES[known] == names, 512 + known, sign) + 1
    nth = np.arange(len(start)) - (np.cumsum(count) - count)[run]
    one = np.where(nth > 0, np.roll(says, 1), 0)
    two = np.where(nth > 1, np.roll(says, 2), 0)
    inside = [one, 1024 * two + one, np.minimum(count[run] - nth, 3)]
    return _spread(tokens + [w[run] for w in whole] + inside), count


class Tagger:
    """Weights of features and of steps from tag to tag, and the letter triples that are usual in the corpus."""

    def __init__(self, usual: np.ndarray | tuple = ()):
        self.weights, self.steps, self.triples = np.zeros((BUCKETS, 3)), np.zeros((3, 3)), np.asarray(usual, np.int32)
        self.names = {"": 0}  # of words met near runs while learning; others say nothing
        self.steps[OUT, IN] = -1e4  # a secret begins before it goes on
        self.prepare()

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("weights", "steps", "triples", "names")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def prepare(self) -> None:
        """Work out what follows from the weights and triples alone, and start with an empty store of words."""
        self.usual = np.zeros(1 << 24, bool)
        self.usual[self.triples] = True
        self.near = self.weights[np.array([_near(n) for n in self.names])].sum(axis=2)
        self.forget()

    def forget(self) -> None:
        """Start the store of words anew: what each adds to the scores near it, and to those of its own tokens."""
        self.known: dict[str, int] = {}
        self.name, self.own = np.zeros(0, np.int64), np.zeros((0, 3))
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def fit(self, chains: list[tuple[str, list[int], list[int], float]], rounds: int = 60, rate: float = 0.1) -> Tagger:
        """Maximise the likelihood of (run, features of what is around it, tags, weight) by RMSProp, all chains at once."""
        if not chains:
            return self
        chains = sorted(chains, key=lambda c: len(c[2]))
        own, count = own_features([c[0] for c in chains], self.usual)
        features = np.hstack([own, np.repeat(np.array([c[1] for c in chains], np.int32), count, axis=0)])
        truth = np.eye(3)[[tag for c in chains for tag in c[2]]]
        weight, length = np.array([c[3] for c in chains]), count
        each, heavy = features.ravel(), np.repeat(weight, length)[:, None]
        groups, at = [], 0  # chains of one length each: where their tokens are, how many chains, their weights
        for size in np.unique(length).tolist():
            own = weight[length == size]
            groups.append((slice(at, at + size * len(own)), len(own), own))
            at += size * len(own)
        past, past_steps = np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)
        for turn in range(rounds):
            flat = self.weights[features].sum(axis=1)
            odds, change_steps = np.zeros_like(flat), -0.05 * np.where(self.steps > -100, self.steps, 0)
            for part, n, own in groups:
                scores, real = flat[part].reshape(n, -1, 3), truth[part].reshape(n, -1, 3)
                forward, backward = np.zeros_like(scores), np.zeros_like(scores)
                forward[:, 0] = scores[:, 0] + [0, 0, -1e4]
                for t in range(1, scores.shape[1]):
                    forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.steps, axis=1) + scores[:, t]
                for t in range(scores.shape[1] - 2, -1, -1):
                    backward[:, t] = np.logaddexp.reduce(self.steps + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                total = np.logaddexp.reduce(forward[:, -1], axis=1)
                odds[part] = np.exp(forward + backward - total[:, None, None]).reshape(-1, 3)
                both = np.exp(forward[:, :-1, :, None] + self.steps + (scores[:, 1:] + backward[:, 1:])[:, :, None] - total[:, None, None, None])
                change_steps += np.einsum("n,ntij->ij", own, real[:, :-1, :, None] * real[:, 1:, None] - both)
            slope = (truth - odds) * heavy
            change = np.stack([np.bincount(each, np.repeat(slope[:, k], features.shape[1]), BUCKETS) for k in range(3)], axis=1) - 0.05 * self.weights
            change_steps[OUT, IN] = 0
            past, past_steps = 0.8 * past + 0.2 * change**2, 0.8 * past_steps + 0.2 * change_steps**2
            step = rate * (1 - turn / rounds)
            self.weights += step * change / np.sqrt(past)
            self.steps += step * change_steps / np.sqrt(past_steps)
        self.prepare()
        return self

    def learn(self, words: list[str]) -> np.ndarray:
        """Places of the words in the store, which gets those that it lacks."""
        if len(self.known) > MOST_RUNS or len(self.own) > MOST_TOKENS:
            self.forget()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            long, count = np.array([len(w) >= LEAST for w in new]), np.zeros(len(new), np.int64)
            if long.any():
                rows, count[long] = own_features([w for w in new if len(w) >= LEAST], self.usual)
                self.own = np.concatenate([self.own, self.weights[rows].sum(axis=1)])
            self.first = np.append(self.first, len(self.own) - count.sum() + np.cumsum(count) - count)
            self.count = np.append(self.count, count)
            get, bare = self.names.get, [w.strip(string.punctuation).lower() for w in new]
            self.name = np.append(self.name, [get(b) or (0 if b.isalpha() else get(_name(w), 0)) for w, b in zip(new, bare, strict=True)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def decode(self, first: np.ndarray, count: np.ndarray, around: np.ndarray) -> list[np.ndarray]:
        """The likeliest tags by Viterbi, all chains at once and the longest first: for each place, those of the chains that reach it."""
        reach = np.searchsorted(-count, -np.arange(count[0]), "left")
        best, back = self.own[first] + around + [0, 0, -1e4], []
        for t, k in enumerate(reach[1:].tolist(), 1):
            steps = best[:k, :, None] + self.steps
            back.append(steps.argmax(axis=1).astype(np.int8))
            best[:k] = steps.max(axis=1) + self.own[first[:k] + t] + around[:k]
        tag, tags = best.argmax(axis=1).astype(np.int8), []
        for k, step in zip(reach[:0:-1].tolist(), reversed(back), strict=True):
            tags.append(tag[:k].copy())
            tag[:k] = step[np.arange(k), tag[:k]]
        return [tag, *reversed(tags)]


def invent(rng: random.Random, words: list[str], told: bool) -> str:
    """A secret as people or programs make them; those made of words only where a word tells of them."""
    kind = rng.randrange(6 if told else 3)
    if kind < 3:
        prefix = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))) + rng.choice("_-") if rng.random() < 0.3 else ""
        signs = (string.ascii_letters + string.digits, string.ascii_letters, string.ascii_letters + string.digits + "!@#$%^&*?+-_")[kind]
        return prefix + "".join(rng.choices(signs, k=rng.randint(LEAST, 44)))
    some = [w for w in rng.choices(words, k=12) if w.isalpha() and len(w) > 2][:3] or ["open", "sesame"]
    joined = "".join(w.capitalize() if kind < 5 else w.lower() for w in some)
    if kind == 4:
        joined = some[0].capitalize().translate(LOOKALIKES) + rng.choice("!?#*") + str(rng.randrange(1000))
    return joined if len(joined) >= LEAST else joined + "".join(rng.choices(string.ascii_letters, k=LEAST))


def _setting(rng: random.Random, words: list[str]) -> str:
    """The start of a line that sets a variable, such as NAME=."""
    name = "_".join(w for w in rng.choices(words, k=rng.randint(1, 2)) if w.isalpha()) or "x"
    return (name.upper() if rng.random() < 0.7 else name.lower()) + rng.choice(("=", "=", ":"))


def _example(tagger: Tagger, file: list[int], words: list[str], at: int, secrets: list[tuple[int, int]], weight: float = 1.0, hide: bool = False) -> list[tuple]:
    """The chain of the run ``words[at]``, in which the given spans are secret, unless it is too long to learn from."""
    around = [words[at - k] if at >= k else "" for k in (1, 2, 3)] + [words[at + 1] if at + 1 < len(words) else ""]
    names = ["" if hide and len(w) > 1 else _name(w) for w in around]
    for name in names:
        tagger.names.setdefault(name, len(tagger.names))
    near = [*file, *(x for k, name in enumerate(names) for x in _near(name)[k])]
    tags = []
    for m in TOKEN.finditer(words[at]):
        inside = any(a <= m.start() and m.end() <= b for a, b in secrets)
        tags.append((IN if tags and tags[-1] else BEGIN) if inside else OUT)
    return [(words[at], near, tags, weight)] if len(tags) <= LONGEST else []


def learn_secrets(documents: DataFrame) -> Tagger:
    """Fit a tagger on documents drawn by a hash: what the patterns find is secret, and so are invented secrets put into them."""
    text = F.col("text").cast("string")
    drawn = draw(documents, TRAIN_ROWS).filter(text.isNotNull() & (F.length(text) <= TRAIN_CHARS))
    texts = sorted(row.text for row in drawn.select(text.alias("text")).collect())
    seen, long = np.zeros(1 << 24, np.int32), 0
    for text in texts:
        long += sum(len(w) >= LEAST for w in text.split())
        seen[np.unique(_triples(np.frombuffer(text.encode(), np.uint8)))] += 1
    tagger, rng, chains = Tagger(np.flatnonzero(seen > 1)), random.Random(1), []
    share, each = min(1.0, ORDINARY / max(1, long)), -(-INVENTED // max(1, len(texts)))
    for text in texts:
        known = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        known += [(a, b) for a, kind, b in patterns(text) if kind]
        places = [m.span() for m in RUN.finditer(text)] if known else []
        words, secret, file = text.split(), set(), _file(text)
        for a, b in known:
            at = bisect_right(places, (a, len(text))) - 1
            secret.add(at)
            for hide in (False, True):
                chains += _example(tagger, file, words, at, [(a - places[at][0], b - places[at][0])], hide=hide)
        secret.update(i + k for i, w in enumerate(words) if _name(w) in TELLING for k in (1, 2, 3))  # may be, unknown to the patterns
        plain = [i for i, w in enumerate(words) if len(w) >= LEAST and i not in secret]
        for i in plain:
            if rng.random() < share:
                chains += _example(tagger, file, words, i, [], 1 / share, hide=rng.random() < 0.5)
        for _ in range(each if words else 0):
            i, told = rng.randrange(len(words)), rng.random() < 0.7
            before = words[max(0, i - 3) : i] + ([w for w in (rng.choice(list(TELLING)), rng.choice(JOINTS)) if w] if told else [])
            left, right = rng.choice([("", ""), ("", ""), ("", "."), ("", ","), ('"', '"'), ("'", "'"), ("(", ")")])
            form = rng.random()
            if form < 0.25:
                left = _setting(rng, words) + left
            elif form < 0.4:  # a password in an address
                left, right = f"{rng.choice(SCHEMES)}://{rng.choice(words).lower()}:", f"@{rng.choice(words).lower()}.{rng.choice(words).lower()}/"
            value = invent(rng, words, told)
            chains += _example(tagger, file, [*before, left + value + right, *words[i : i + 1]], len(before), [(len(left), len(left + value))])
            if plain:  # not every word after a telling one or an equals sign is secret
                ordinary = (_setting(rng, words) if rng.random() < 0.25 else "") + words[rng.choice(plain)]
                if told or "=" in ordinary:
                    chains += _example(tagger, file, [*before, ordinary, *words[i : i + 1]], len(before), [])
    return tagger.fit(chains)


def tagged(tagger: Tagger, texts: list[str | None]) -> list[list[tuple[int, int]]]:
    """(start, end) of the secrets that the tagger finds in each text."""
    words, starts = [""] * 3, []
    for text in texts:
        starts.append(len(words))
        words += (text or "").split()
        words += [""] * 3
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    ids = tagger.learn(words)
    at = np.flatnonzero(tagger.count[ids])
    if not len(at):
        return found
    at = at[np.argsort(-tagger.count[ids[at]], kind="stable")]
    around = sum(tagger.near[tagger.name[ids[at + step]], k] for k, step in enumerate((-1, -2, -3, 1)))
    files = tagger.weights[np.array([_file(text or "") for text in texts])].sum(axis=1)
    around += files[np.searchsorted(starts, at, "right") - 1]
    tags = tagger.decode(tagger.first[ids[at]], tagger.count[ids[at]], around)
    secret = np.zeros(len(at), bool)
    for now in tags:
        secret[: len(now)] |= now > 0
    places: dict[int, list[tuple[int, int]]] = {}
    for i in sorted(np.flatnonzero(secret).tolist(), key=at.__getitem__):
        k = bisect_right(starts, at[i]) - 1
        if k not in places:
            places[k] = [m.span() for m in RUN.finditer(texts[k])]
        low, high = places[k][at[i] - starts[k]]
        start = None
        for t, m in enumerate(TOKEN.finditer(texts[k], low, high)):
            tag = tags[t][i]
            if start is not None and tag != IN:
                found[k].append((start, end))
                start = None
            if tag == BEGIN:
                start = m.start()
            end = m.end()
        if start is not None:
            found[k].append((start, end))
    return [[(a, b) for a, b in spans if b - a >= LEAST] for spans in found]


def scan_texts(tagger: Tagger, texts: list[str | None]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "found")}
    for text, spans in zip(texts, tagged(tagger, texts), strict=True):
        base = patterns(text or "")
        more = [(a, 3, b) for a, b in spans if not any(a < y and x < b for x, _, y in base)]
        listed = [[f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(s)] for s in (base, base + more)]
        for k in range(3):
            out[f"n_{KINDS[k]}"].append(sum(x[1] == k for x in base))
        out["base_sha256"].append(hashlib.sha256(",".join(listed[0]).encode()).hexdigest())
        out["spans"].append(",".join(listed[1]))
        out["found"].append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(base + more)])
    return out


def find_secrets(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Per document: counts by pattern, spans as text and their digest, and ``found``, the spans as rows."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or learn_secrets(documents))
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, found array<struct<kind string, start long, end long>>"
    return per_document(documents, schema, lambda texts: scan_texts(shared.value, texts), forget=lambda: shared.value.forget()).drop("held_out")


def redact(text: str | None, more: list[tuple[int, int]]) -> str | None:
    """The text with what the patterns find and the spans ``more`` replaced by ``REDACTED``."""
    if text is None:
        return None
    spans, at, out = sorted([(a, b) for a, _, b in patterns(text)] + more), 0, []
    for a, b in spans:
        if a >= at:
            out += [text[at:a], REDACTED]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The same rows and columns, with every secret in the texts replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger or learn_secrets(documents))

    def clean(texts: list[str | None]) -> dict[str, list]:
        return {"clean": list(map(redact, texts, tagged(shared.value, texts)))}

    rows = per_document(documents, "clean string", clean, carry=True, forget=lambda: shared.value.forget())
    return rows.select(*(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
