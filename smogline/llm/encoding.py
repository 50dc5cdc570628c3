"""Encode and decode documents with a given tokenizer, reusing shared chunks.

Texts are cut where the hash of a word says so, so that equal passages fall
into equal chunks whatever stands before them. A chunk has the white space before
its first word. A task encodes each distinct chunk once. Where the tokenizer drops
white space and splits there, a chunk is put together from its words, which are
encoded once too; otherwise its text is encoded as a whole. Where it also lowers
letters and parts them from a symbol, "Word," and "word" share the piece "word".

At each join, the two words on both sides are encoded together; where that differs
from the parts, the chunks are merged and encoded as one, so that all joins agree.

Null and empty texts have no tokens. Texts of any length are encoded whole. Repeated
rows give equal results, an empty table an empty one. The tokenizer's file is read
where the job starts and sent to the executors; truncation and padding stay off.
"""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.llm.batches import per_document
from smogline.llm.hashing import LOWER, SPACES, Slices, pieces, text_buffer, words

CUT_BITS = 5  # a chunk has about 2**CUT_BITS words
MOST_WORDS, MOST_CHUNKS, MOST_JOINS = 700_000, 50_000, 200_000  # that a task remembers
#: Texts that show how a tokenizer treats white space: their words give the same pieces apart as together.
PROBES = ("a b", "it 's a  1 2 . ,\n\tB", " é - x ", "don't ( stop )")
LETTERS = string.ascii_lowercase
LETTER, SYMBOL, OTHER = 1, 2, 3  # kinds of bytes: a word with one of the last kind is never cut


def kinds_of_bytes(tokenizer) -> np.ndarray:
    """Which ASCII letters and symbols the tokenizer always splits from each other.

    It is tried on each symbol between all pairs of letters, as some split "'ll"
    off. All bytes are OTHER if it keeps capitals or cuts runs of letters.
    """
    kinds = np.full(256, OTHER, np.uint8)

    def split(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is not None and split(LETTERS) == split(LETTERS.upper()) == [LETTERS]:
        kinds[list(string.ascii_letters.encode())] = LETTER
        for symbol in string.digits + string.punctuation:
            pairs, alone = [a + b for a in LETTERS for b in LETTERS], split(symbol)
            if split(" ".join(p + symbol + p for p in pairs)) == [x for p in pairs for x in (p, *alone, p)]:
                kinds[ord(symbol)] = SYMBOL
    return kinds


class Encoder:
    """Packed ids (little-endian unsigned 32-bit integers) of words and chunks. Each store starts anew when it is full."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already keep all cores busy
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.by_words = all(b"".join(self.encode([text.encode()])) == b"".join(self.encode(text.encode().split())) for text in PROBES)
        self.kinds = kinds_of_bytes(self.tokenizer) if self.by_words else np.full(256, OTHER, np.uint8)
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def decode(self, ids: list[int]) -> str:
        """As the tokenizer does; without a decoder, that is its tokens with a space between them."""
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def learn_words(self, found: list[bytes]) -> None:
        """Make sure that all these distinct words or pieces of words are known."""
        unseen = [w for w in found if w not in self.words]
        if len(self.words) + len(unseen) > MOST_WORDS:
            self.words.clear()
            unseen = found
        plain = [w for w in unseen if self.kinds[w[0]] == LETTER and w.isalpha() and w.islower()]
        model = self.tokenizer.model  # a run of letters needs no other step
        self.words.update((w, array("I", [t.id for t in model.tokenize(w.decode())]).tobytes()) for w in plain)
        others = list(set(unseen).difference(plain))
        self.words.update(zip(others, self.encode(others), strict=True))

    def cut_words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The words or pieces of words of all texts, and the index of each text's first one (one more than texts)."""
        raw = b"".join(texts)
        data, starts = np.frombuffer(raw, np.uint8), np.cumsum([0, *map(len, texts)])
        kinds, lower = self.kinds[data], raw.lower()
        if any(token in lower for token in self.added):  # the tokenizer looks for these before it splits
            kinds[:] = OTHER
        begin, end, _ = words(data, starts)
        others = np.concatenate(([0], np.cumsum(kinds == OTHER)))
        uncut = others[end] > others[begin]
        change = np.zeros(len(data) + 1, np.int8)
        change[begin[uncut]] += 1
        change[end[uncut]] -= 1
        kinds[np.cumsum(change[:-1], dtype=np.int8) > 0] = OTHER
        starting = np.zeros(len(data), bool)
        starting[1:] = kinds[1:] != kinds[:-1]
        starting[begin] = True
        filled = ~SPACES[data]
        kept = np.where(kinds == LETTER, LOWER[data], data)[filled]
        edges = np.append(np.flatnonzero(starting[filled]), len(kept))
        column = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(kept)])
        return column, np.searchsorted(np.flatnonzero(starting & filled), starts)

    def put_together(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each text from those of its words or their pieces, each distinct one looked up once."""
        column, first = self.cut_words(texts)
        coded = column.dictionary_encode()
        held, starts = text_buffer(coded.dictionary.cast(pa.large_string()))
        raw, edges = held.tobytes(), starts.tolist()
        distinct = [raw[x:y] for x, y in zip(edges, edges[1:], strict=False)]
        self.learn_words(distinct)
        known = [self.words[w] for w in distinct]
        size, word = np.fromiter(map(len, known), np.int64, len(known)) // 4, coded.indices.to_numpy()
        after = np.concatenate(([0], np.cumsum(size[word])))
        source = np.repeat((np.cumsum(size) - size)[word] - after[:-1], size[word]) + np.arange(after[-1])
        packed = np.frombuffer(b"".join(known), np.uint32)[source].tobytes()
        cut = (4 * after[first]).tolist()
        return [packed[x:y] for x, y in zip(cut, cut[1:], strict=False)]

    def learn_chunks(self, found: set[bytes]) -> None:
        new = [c for c in found if c not in self.chunks]
        if len(self.chunks) + len(new) > MOST_CHUNKS:
            self.chunks.clear()
            new = list(found)
        if self.by_words:
            self.chunks.update(zip(new, self.put_together(new), strict=True))
        else:
            self.chunks.update(zip(new, self.encode(new), strict=True))

    def learn_joins(self, found: set[tuple[bytes, bytes]]) -> None:
        """Find out whether the words around each join give the same ids together as apart."""
        new = [j for j in found if j not in self.joins]
        if len(self.joins) + len(new) > MOST_JOINS:
            self.joins.clear()
            new = list(found)
        if self.by_words:
            ids = self.put_together([w for pair in new for w in pair])
        else:
            ids = self.encode([w for pair in new for w in pair])
        apart = [a + b for a, b in zip(ids[::2], ids[1::2], strict=True)]
        self.joins.update((pair, ids == both) for pair, ids, both in zip(new, apart, self.encode([a + b for a, b in new]), strict=True))

    def documents(self, texts: list[list[bytes]]) -> list[bytes]:
        """Packed ids of each text, given as its chunks."""
        around = [[(left.rsplit(None, 1)[-1], first_word(right)) for left, right in zip(chunks, chunks[1:], strict=False)] for chunks in texts]
        self.learn_joins({pair for pairs in around for pair in pairs})
        runs = []
        for chunks, pairs in zip(texts, around, strict=True):
            run = [chunks[:1]]
            for chunk, pair in zip(chunks[1:], pairs, strict=True):
                if self.joins[pair]:
                    run.append([chunk])
                else:
                    run[-1].append(chunk)
            runs.append(run)
        self.learn_chunks({part[0] for run in runs for part in run if len(part) == 1})
        return [b"".join(self.chunks[part[0]] if len(part) == 1 else self.encode([b"".join(part)])[0] for part in run) for run in runs]


def first_word(chunk: bytes) -> bytes:
    """The first word of a chunk with the white space before it."""
    return chunk[: len(chunk) - len(chunk.lstrip())] + chunk.split(None, 1)[0]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def encode_texts(encoder: Encoder, texts: list[str | None], with_ids: bool) -> dict[str, list]:
    data, starts = text_buffer(pa.array(texts, pa.string()))
    out: dict[str, list] = {"ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
    for i, j in pieces(starts):
        run = data[starts[i] : starts[j]]
        raw, edge = run.tobytes(), (starts[i : j + 1] - starts[i]).tolist()
        begin, end, first = words(run, starts[i : j + 1] - starts[i])
        cut = (Slices(run).names(begin, end) & np.uint64((1 << CUT_BITS) - 1)) == 0
        cut[first[:-1][first[:-1] < len(cut)]] = False  # a text's first word ends no chunk
        chunks = []
        for k in range(j - i):
            inner = end[np.flatnonzero(cut[first[k] : first[k + 1]]) + first[k] - 1].tolist()
            edges = [edge[k], *inner, edge[k + 1]]
            chunks.append([raw[x:y] for x, y in zip(edges, edges[1:], strict=False)])
        for ids in encoder.documents(chunks):
            numbers = array("I", ids)
            out["ids"].append(np.frombuffer(ids, "<u4").astype(np.int32) if with_ids else None)
            out["n_tokens"].append(len(numbers))
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(numbers).encode()).hexdigest())
    if not with_ids:
        out.pop("ids")
    return out


def encode_documents(documents: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """doc_id, ids (if wanted), n_tokens and the SHA-256 of the ids and of the decoded text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    schema = "ids array<int>, " * with_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return per_document(documents, schema, lambda texts: encode_texts(_encoder(shared.value), texts, with_ids)).drop("held_out")
