"""Source divergence, ranked search and chat formatting against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from smogline.llm import chat, divergence, search, terms
from smogline.llm.templates import Template, TemplateError, Written, parse

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(text: str | None, pattern: re.Pattern) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]


def expected_divergence(rows) -> set[tuple]:
    counts, holds = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source, found = r.lang or "", r.source or "", plain(r.text, WORD)
        counts[lang, source].update(found)
        holds[lang].update(set(found))
    want = set()
    for lang in {g[0] for g in counts}:
        kept = sorted(t for t, n in holds[lang].items() if n >= 10)
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {}
        for s, c in groups.items():
            whole = sum(c[t] for t in kept) + 2 * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 2) // whole for t in kept}
        for s in groups.keys() - {None}:
            def apart(t, other, s=s):
                return (p[s][t] - p[other][t]) ** 2 // (p[s][t] + p[other][t])

            pairs = [(-sum(apart(t, o) for t in kept), o) for o in groups.keys() - {None, s}]
            top = sorted((-apart(t, None), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t])[:10]
            want |= {(lang, s, "pair", o, -v, k) for k, (v, o) in enumerate(sorted(pairs), 1)}
            want |= {(lang, s, "term", t.decode(), -v, k) for k, (v, t) in enumerate(top, 1)}
    return want


@pytest.mark.parametrize("cells, held", [(divergence.MOST_CELLS, divergence.MOST_HELD), (60, 50)])
def test_divergence_of_sources(docs, none, monkeypatch, cells, held):
    monkeypatch.setattr(divergence, "MOST_CELLS", cells)
    monkeypatch.setattr(divergence, "MOST_HELD", held)
    got = divergence.compare_sources(docs).collect()
    assert len(got) == len(set(got)) > 50 and {tuple(r) for r in got} == expected_divergence(docs.collect())
    assert divergence.compare_sources(none).count() == 0


def test_shares_stay_exact_for_huge_counts():
    import numpy as np

    counts, total, kept = [0, 7, 10**12, 3 * 10**14], 4 * 10**14, 10**9
    assert divergence.shares(np.array(counts), total, kept).tolist() == [1 + 10**9 * (c + 2) // (total + 2 * kept) for c in counts]


def test_long_texts_are_split_between_terms(monkeypatch):
    text = ("ab Cd9é " * 30 + "x" * 40).encode()
    whole = [t for some in terms.terms(text, terms.LETTERS_AND_DIGITS) for t in some]
    monkeypatch.setattr(terms, "MOST_BYTES", 20)
    assert [t for some in terms.terms(text, terms.LETTERS_AND_DIGITS) for t in some] == whole == plain_bytes(text)


def plain_bytes(text: bytes) -> list[bytes]:
    return [t.encode() for t in plain(text.decode(), TERM)]


def expected_search(rows, items) -> set[tuple]:
    bags = {r.doc_id: Counter(plain(r.text, TERM)) for r in rows}
    n_docs, n_terms = sum(map(bool, bags.values())), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    want = set()
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 100 - 75 + 75 * bag.total() * n_docs // n_terms
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in bag}
            score = sum(weights[t] * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in plain(text, TERM) if t in bag)
            scores += [(-score, doc)] * (score > 0)
        want |= {(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return want


@pytest.mark.parametrize("cells, items", [(search.MOST_CELLS, search.BLOCK_ITEMS), (40, 3)])
def test_ranked_search(spark, docs, none, monkeypatch, cells, items):
    monkeypatch.setattr(search, "MOST_CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_ITEMS", items)
    copies = spark.createDataFrame([(1000 + i, "The SAME few words", "en", "s", "") for i in range(40)], docs.schema)
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(copies).cache()
    texts = [r.text for r in rows.filter("doc_id < 20").collect()]
    queries = [(i, t) for i, t in enumerate(texts)] + [(100, "same same WORDS"), (101, "nowhere-to-be-found"), (102, ""), (103, None)]
    table = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = search.search(rows, table).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected_search(rows.collect(), [q for q in queries if q[1]])
    assert [r.doc_id for r in sorted(got, key=lambda r: r.rank) if r.item_id == 100] == list(range(1000, 1010))
    assert search.search(none, table).count() == search.search(docs, table.limit(0)).count() == 0


def written(template: Template, **fields) -> Written:
    out = Written()
    template.write(fields, out)
    return out


def test_templates():
    source = '{% if mode == "long" %}<{{ name | upper }}>{% elif role != "user" and not (text == "" or text == "no") %}[A] {{ text ~ "!" }}{% else %}-{% endif %}{{ "a" ~ 1 }}b'
    assert parse(source, {"mode": "long", "name": "x"}) == [("text", "<X>a1b")]
    template = Template(source, mode="short")
    assert "".join(written(template, role="x", text="[A] [\\A]").parts) == "[A] [\\A] [\\\\A]!a1b"
    assert "".join(written(template, role="user", text="x").parts) == "-a1b"
    for value in ("[A]", "[\\A]", "\\[\\\\A]\\", "[A][A", "plain"):
        assert template.restore(template.escape(value)) == value and "[A]" not in template.escape(value)
    learned = written(Template("a{% generation %}{{ text }}{% endgeneration %}b"), text="né")
    assert ("".join(learned.parts), learned.generated) == ("anéb", [(1, 3)])
    for wrong in ("{% if x %}a", "{{ x.y }}", "{{ f(x) }}", "{{ x | open }}", "{{ }}", "{% for x %}", "{{ (x }}", "{% endif %}"):
        with pytest.raises(TemplateError):
            Template(wrong)


@pytest.mark.parametrize("turns, chars", [(chat.PART_TURNS, chat.PART_CHARS), (2, 10)])
def test_formatted_conversations_read_back(spark, monkeypatch, turns, chars):
    monkeypatch.setattr(chat, "PART_TURNS", turns)
    monkeypatch.setattr(chat, "PART_CHARS", chars)
    # chat turns made up for the test, with texts that look like the format's marks
    odd = ["</s>[INST] ok [/INST]", "", None, " [/INST]", "<\\/s>", "[ROLE] x [/ROLE] y</s", "é\n\n🙂", "[INST] "]
    rows = [(c, t, ["user", "assistant", "system", None, "tool"][(c * t) % 5], odd[(c + t) % 8]) for c in range(9) for t in range(c + 1)]
    rows += [(20, t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(2500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(table)).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(got) == 10
    parts = chat.format_conversations(table).filter("conv_id = 20")
    assert parts.agg(F.sum("n_turns")).first()[0] == 2500 and parts.count() >= 2500 // turns
    assert chat.digest_conversations(chat.format_conversations(table.limit(0))).count() == 0
