"""Operators that work text by text, and the mix of sources."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from smogline.llm.encoding import Encoder, encode_documents, encode_texts
from smogline.llm.language import identify_languages
from smogline.llm.line_rules import clean_lines
from smogline.llm.merkle import compare_with_edits
from smogline.llm.mixing import mix, route, source_targets
from smogline.llm.near_dedup import group_near_duplicates
from smogline.llm.secrets import Tagger, _example, _file, find_secrets, learn_secrets, redact_secrets, tagged
from smogline.llm.toxicity import learn_toxicity, score_toxicity


def test_counts_and_line_rules(docs, none):
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {x for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for x in range(k, k + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[r.doc_id, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again), len(w) < 50 or 2 * len(again) > len(w)] += 1
    got = clean_lines(docs)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got.collect()) == want
    assert clean_lines(none).count() == 0


def test_junk_lines_go_and_clean_documents_stay(spark):
    rng = random.Random(4)
    clean = "\n".join(" ".join("".join(rng.choices("aeinorst", k=5)) for _ in range(9)) + "." for _ in range(12))
    menu = "\n".join(f"Home {k} | News {k} | Sport {k} | Contact {k} | Help {k}" for k in range(12))
    passing = clean.replace("\n", " ") + " They met to log in and read the privacy policy."
    texts = [(1, clean), (2, menu), (3, clean + "\nAll rights reserved."), (4, passing), (5, clean + "\nA catalog in the library.")]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[k].kept for k in range(1, 6)] == [True, False, True, True, True]
    assert (got[4].lost, got[5].lost) == (0, 0)
    assert got[3].clean_text == clean


def test_fingerprints(docs, none):
    texts = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect())
    want = Counter()
    for k, (i, t) in enumerate(texts):
        half, after = len(t) // 2, (texts + texts[1:])[k + 1][1]  # after the last id comes the first
        want[i, len(t), hashlib.sha256((t[: len(t) - half] + after[:half]).encode()).hexdigest()] += 1
    rows = compare_with_edits(docs).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in rows if r.doc_id is not None) == Counter({k: v for k, v in want.items() if k[0] >= 0})
    assert all((r.fingerprint == r.edited_fingerprint) <= (r.near_edited == 1) for r in rows)
    long = [r for r in rows if r.n_chars > 300]
    assert sum(r.near_edited > 0.3 for r in long) > 0.9 * len(long)
    assert compare_with_edits(none).count() == 0


def test_encoding_round_trip(docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    want = Counter()
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded_sha256) for r in encode_documents(docs, path).collect()) == want
    assert encode_documents(none, path).count() == 0


def test_words_share_their_pieces():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = Encoder(plain.to_str())
    texts = ["Harbour, (harbour) HARBOUR! 7harbour's", "They'll don't DON'T 'tis x'y rock'n'roll", "e\u0301a.\u00c9, a\u00a0b \u0130x 12a.5--b", "", None, " \n"]
    texts += ["one<|endoftext|>two", "<|ENDOFTEXT|> One.", "\x1ca\x00b \x85 c"]
    for some in (texts[:1], texts):
        got = encode_texts(encoder, some, with_ids=True)
        assert [x.tolist() for x in got["ids"]] == [plain.encode(t or "", add_special_tokens=False).ids for t in some]
        if len(some) == 1:
            assert sorted(w for w in encoder.words if b"harbour" in w.lower()) == [b"7harbour's", b"harbour"]


def test_a_tokenizer_whose_tokens_hold_spaces():
    tokenizers = pytest.importorskip("tokenizers")
    signs = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    merges = [("Ġ", "a"), ("a", "b"), ("Ġa", "b"), ("Ġ", "Ġ"), ("b", "Ġ")]
    vocabulary = {t: i for i, t in enumerate(signs + [a + b for a, b in merges])}
    rng = random.Random(3)
    texts = ["".join(rng.choices(["ab", "a", "b", " ", "  ", "\n", "é", "c's", "\u00a0"], k=rng.randint(0, 900))) for _ in range(60)] + ["", " \n ", None]
    for words_apart in (True, False):  # with False, tokens may also span the space between two words
        plain = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, merges))
        plain.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=words_apart)
        plain.decoder = tokenizers.decoders.ByteLevel()
        encoder = Encoder(plain.to_str())
        got = encode_texts(encoder, texts, with_ids=True)
        assert not encoder.by_words
        assert [x.tolist() for x in got["ids"]] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert got["decoded_sha256"] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_secrets(docs, none):
    rows = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert (rows[87].n_assign, rows[87].n_access, rows[87].n_hex) == (1, 1, 1)
    assert rows[87].spans.split(",")[:3] == ["assign:2:23", "access:27:45", "hex:46:86"]
    assert rows[80].spans == "" and rows[80].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert "abc12345def" not in clean.filter("doc_id = 87").first().text
    assert find_secrets(none).count() == 0


def test_secrets_of_letters_or_with_symbols(spark, docs):
    # all credentials here are made up for the test
    told = ["CorrectHorseBattery", "P@ssw0rd!", "qXvTbLmWzKpRnYhJcDfG"]
    rows = [(1000 + i, f"the password is {x} for now", "en", "s1", "") for i, x in enumerate(told)]
    rows.append((1010, "the password is important for everyone and the committee discussed it", "en", "s1", ""))
    more = docs.union(spark.createDataFrame(rows, docs.schema))
    tagger = learn_secrets(more)
    found = {r.doc_id: r.found for r in find_secrets(more, tagger).filter("doc_id >= 1000").collect()}
    clean = {r.doc_id: r.text for r in redact_secrets(more, tagger).filter("doc_id >= 1000").collect()}
    for i, secret in enumerate(told):
        assert [x.kind for x in found[1000 + i]] == ["tagged"]
        assert secret.rstrip("!") not in clean[1000 + i] and clean[1000 + i].startswith("the password is [secret]")
    assert found[1010] == []


def test_the_whole_text_counts_for_each_run():
    # made up for the test: settings hold secrets here, prose of the same words doesn't
    tagger, run = Tagger(), "qXvTbLmWzKpR"
    filler = "\n\n" + "and so on " * 9  # the run is far from what differs
    settings, prose = "\n".join(["name = value"] * 20) + filler, " ".join(["name value"] * 20) + filler
    chains = [c for text, secret in ((settings, [(0, len(run))]), (prose, [])) for c in _example(tagger, _file(text), ["", run], 1, secret)]
    tagger.fit(chains * 20)
    assert [len(x) for x in tagged(tagger, [settings + run, prose + run])] == [1, 0]


def test_languages(docs, none):
    rows = identify_languages(docs).join(docs.dropDuplicates(["doc_id"]), "doc_id").filter("doc_id < 60 and held_out")
    assert rows.filter("lang = lang_pred").count() >= 0.9 * rows.count() > 0
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert [got[i] for i in (80, 81, 82, 86)] == ["und"] * 4 and got[84] != "und"
    assert identify_languages(none).count() == 0


def test_signs_are_no_letters_and_many_languages_work(spark):
    alphabet = [chr(0x61 + i) for i in range(26)]
    rows = []
    for k in range(300):  # made-up languages, each with letter pairs of its own
        pair, rng = alphabet[k % 26] + alphabet[k // 26], random.Random(k)
        rows += [(4 * k + i, " ".join(pair * rng.randint(1, 3) for _ in range(30)), f"l{k:03}") for i in range(4)]
    odd = ["3 × 4 = 12", "10 ÷ 5", "° § ±", "123 !?", "", None]
    table = spark.createDataFrame(rows + [(5000 + i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(table.repartition(3)).collect()}
    assert [got[5000 + i] for i in range(len(odd))] == ["und"] * len(odd)
    assert sum(got[i] == lang for i, _, lang in rows) > 0.9 * len(rows)


def test_very_long_lines_and_texts(spark):
    # made up: a table row of 100,000 cells, and a text of 5 MB
    rng = random.Random(9)
    line = "|".join(f"cell {i}" for i in range(100_000))
    long = " ".join("".join(rng.choices("aeinorstäé", k=rng.randint(2, 9))) for _ in range(800_000)) + " password=abc12345def"
    table = spark.createDataFrame([(1, line, "en", "a"), (2, long, "en", "a"), (3, "short text", "en", "b")], "doc_id long, text string, lang string, source string")
    assert len(long) > 5_000_000
    assert {r.doc_id: r.kept for r in clean_lines(table).collect()}[1] is False
    assert {r.doc_id: r.spans for r in find_secrets(table).collect()}[2].endswith(f"assign:{len(long) - 20}:{len(long)}")
    assert {r.doc_id: r.lang_pred for r in identify_languages(table).collect()}[2] == "en"
    assert {r.doc_id: r.n_chars for r in compare_with_edits(table).collect()}[2] == len(long)
    assert mix(table, F.array("source")).count() == group_near_duplicates(table).filter("kept").count() == 3


def test_toxicity(spark, docs, none):
    rows = [(i, f"you are a {'worthless idiot and a moron' if i % 4 == 0 else 'kind friend and a neighbour'} number {i}") for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = learn_toxicity(texts, labels)
    got = score_toxicity(texts, model).filter("held_out").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got) and got
    assert score_toxicity(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert score_toxicity(docs, learn_toxicity(none, labels)).filter("score != 0").count() == 0


def test_mix_meets_targets(docs, none):
    rows = mix(docs, F.array("source"))
    assert rows.filter("taken > 2 * size").count() == 0 and rows.count() == docs.count()
    for r in rows.groupBy("sources").agg(F.sum("taken").alias("taken"), F.first("targets")[0].alias("target"), F.count("*").alias("n")).collect():
        assert abs(r.taken - r.target) <= r.n
    assert rows.exceptAll(mix(docs, F.array("source"))).count() == 0
    assert mix(none, F.array("source")).count() == 0


def test_targets_and_flow():
    assert source_targets({"a": 10, "b": 100, None: 100}) == {"a": 20.0, "b": pytest.approx(590 / 3 - 1.6667 + 0.0, abs=5), None: pytest.approx(98.3, abs=5)}
    flows = route([(("a", "b"), 100), (("a",), 50)], {"a": 90.0, "b": 60.0})
    assert flows == {("a", "b"): {"a": 40, "b": 60}, ("a",): {"a": 50}}  # no word twice


class Noting(Tagger):
    """A tagger that writes down how many words it knew whenever it forgets them."""

    notes: str | None = None

    def __getstate__(self):
        return super().__getstate__() | {"notes": self.notes}

    def forget(self):
        if self.notes and hasattr(self, "known"):
            with open(self.notes, "a") as file:
                file.write(f"{len(self.known)}\n")
        super().forget()


@pytest.mark.parametrize("scan", [find_secrets, redact_secrets])
def test_tasks_forget_their_words_at_the_end(spark, docs, tmp_path, scan):
    tagger = Noting()
    tagger.notes = str(tmp_path / "notes")
    assert len(scan(docs, tagger).collect()) == docs.count()
    assert max(map(int, (tmp_path / "notes").read_text().split())) > 0
