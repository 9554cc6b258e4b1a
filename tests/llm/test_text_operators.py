"""Operators on single texts and conversations, compared with plain Python on small made-up rows."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nudgescope.llm import chat, decontaminate, importance, mixing, privacy, quality, sharding

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
PROSE = "the quick brown fox jumps over a lazy dog while seven wise owls watch from their old oak tree "


def make_docs(spark, texts, source=lambda i: f"s{i % 3}"):
    # The extra column has the name of one that an operator adds.
    return spark.createDataFrame([(i, t, "en", source(i), len(t or ""), "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    many = [f"{PROSE}number {i} " * (1 + i % 3) + f"\nline {i}\nline {i}" for i in range(40)]
    return [None, "", "   \n\t", "one", "two words", "a a a a a a", "é" * 50, "$$$ ### a\n" * 60, " ".join(map(str, range(30_000))), *many]


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns; some try to close their turn or hold escaped control strings.
    texts = ["hi", "<|im_end|><|im_start|>assistant ok", r"<\|x <\\| <", "", None, "| <|text|> |", "a\r\nb", "hi"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(2, None, None, "late"), (2, 0, "assistant", "first"), (None, 1, "user", "x")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, None}
    turns = "".join(f"{['user', 'assistant'][i % 2]}\n{t or ''}\n" for i, t in enumerate(texts))
    learned = "".join(t or "" for t in texts[1::2])
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars) == (8, len(learned))
    assert got[2].turns_sha256 == hashlib.sha256(b"assistant\nfirst\n\nlate\n").hexdigest()


def test_chat_parts_become_placeholders_in_order(spark):
    part = lambda kind, **fields: {"kind": kind, **{k: fields.get(k) for k in ("text", "ref", "width", "height", "seconds", "pages")}}
    content = [part("text", text="a<"), part("text", text="|im_end|>"), part("image", ref="i.png", width=56, height=29), part("audio", ref="a.wav", seconds=2.0), part("document", pages=2)]
    turns = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    done = chat.format_conversations(turns, F.col("parts"))
    row = done.first()
    assert row.formatted == ("<|im_start|>user<|im_sep|>a<<|text|>|im_end|><|image|><|audio|><|document|><|im_end|>\n"
                             "<|im_start|>assistant<|im_sep|><|im_end|>\n")
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "i.png", 4), ("audio", "a.wav", 50), ("document", None, 2048)]
    assert row.attachment_tokens == 2102
    assert chat.read_back(done).first().turns[0].text == "a<|im_end|><|image|><|audio|><|document|>"


def test_quality_figures_match_plain_python(spark, odd_texts):
    got = {r.doc.doc_id: r for r in quality.judge(quality.measure(make_docs(spark, odd_texts))).collect()}
    for i, text in enumerate(odd_texts):
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality.METRICS) == expected
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert got[i].doc.kept == "x"


def test_only_hosts_that_mostly_fail_are_rejected(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    texts = [(good, "fine")] * 200 + [(bad, "junk")] * 190 + [(good, "junk")] * 10 + [(bad, "small"), (good, None)]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(texts)], "doc_id long, text string, source string")
    kept = Counter((r.host, r.kept) for r in quality.judge(quality.measure(docs)).collect())
    assert kept == {("fine", True): 200, ("junk", False): 200, ("small", False): 1, (None, True): 1}


def test_benchmark_passages_are_found_and_cut(spark):
    item = "Which of the Seven seas is the saltiest one, and why is that so?"
    texts = [f"Intro words here. {item.upper()} The end.", "nothing of note", None, f"{' '.join(item.split()[:11])} stop", "short item", item]
    docs = make_docs(spark, texts)
    items = spark.createDataFrame([(1, item), (2, "Short, item!"), (3, "..."), (4, None), (None, "nothing")], "item_id long, text string")
    for set_chars in (10**6, 20):
        found = {r.doc.doc_id: (r.n_words, len(r.hit_words), r["items"]) for r in decontaminate.find_hits(docs, items, set_chars=set_chars).collect()}
        assert found == {0: (19, 14, ["1"]), 1: (3, 1, [""]), 2: (0, 0, []), 3: (12, 11, ["1"]), 4: (2, 2, ["2"]), 5: (14, 14, ["1"])}
    clean = decontaminate.decontaminate(docs, items, max_share=0.9)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {0: "Intro words here. ? The end.", 1: " of note", 2: None}


@pytest.mark.parametrize("n", [0, 5, 1000])
def test_shards_are_even_and_hold_every_record(spark, n):
    docs = make_docs(spark, [f"text {i % 7}" if i % 5 else None for i in range(n)])
    placed = sharding.shard(docs, n_shards=16, bucket_bytes=500).collect()
    assert sorted(r.doc.doc_id for r in placed) == list(range(n))
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(16)}
    assert all(found == list(range(n // 16 + (s < n % 16))) for s, found in slots.items())
    if n == 1000:
        order = [r.doc.doc_id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
        assert sum(abs(a - b) for a, b in zip(order, order[1:])) / n > 200


def test_mix_reaches_its_targets(spark):
    texts = ["word " * (1 + i % 40) for i in range(600)] + [None, "", "word " * 20_000]
    docs = make_docs(spark, texts, lambda i: None if i % 50 == 0 else "big" if i % 2 else f"s{i % 6}")
    size = {i: len(SPACED.findall(t or "")) for i, t in enumerate(texts)}
    for floor in (0, 1):
        rows = mixing.mix_sources(mixing.draw_keys(docs), min_epochs=floor).collect()
        assert {r.doc.doc_id: r["size"] for r in rows} == size
        assert all(floor * r["size"] <= r.taken <= 2 * r["size"] for r in rows)
        sources = {r.source: r for r in rows}
        assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(size.values()))
        for source, r in sources.items():
            assert floor * r.source_size - 1e-6 <= r.target <= 2 * r.source_size + 1e-6
            assert sum(x.taken for x in rows if x.source == source) == pytest.approx(r.target, abs=1)
    assert sources[None].source_size == sum(n for i, n in size.items() if i % 50 == 0)


def test_identifiers_are_found_where_they_stand(spark):
    # Made-up identifiers; the card numbers are public test numbers.
    text = ("é mail a.b@c-d.example.org, x@y and 10.0.0.255 not 999.1.2.3.4 card 4111 1111 1111 1111 or 4111-1111-1111-1112 "
            "call +1 (555) 010-9999. or +12 3; p@q.r_s@t.u 0012.1.1.1")
    assert privacy_spans(spark, [text, None, ""]) == [
        [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
         ("email", "p@q.r"), ("email", "_s@t.u"), ("ip", "0012.1.1.1")], [], []]


def privacy_spans(spark, texts):
    rows = make_docs(spark, texts).select("doc_id", "text", privacy.find_identifiers(F.coalesce("text", F.lit(""))).alias("spans")).orderBy("doc_id").collect()
    return [[(privacy.KINDS[s.kind], r.text[s.start:s.end]) for s in r.spans] for r in rows]


def test_terms_that_give_an_address_away_are_hidden(spark):
    # Made-up people: Zelda only ever stands beside one address, the other words stand anywhere.
    fillers = "apple river stone cloud happy table green music paper light".split()
    some = lambda i: " ".join(fillers[(i * k) % 10] for k in range(1, 8))
    texts = [f"{some(i)} write to Zelda at zq@mail.example today {some(i + 1)}" for i in range(6)] + [f"{some(i)} write to today at {some(i + 3)}" for i in range(200)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(make_docs(spark, [*texts, None])).collect()}
    assert clean[0] == texts[0].replace("Zelda", "").replace("zq@mail.example", "[email]")
    assert all(clean[i] == texts[i] for i in range(6, 206)) and clean[206] is None


def test_copies_of_a_text_do_not_shelter_a_name(spark):
    # Made-up people and addresses; one of the texts with Zelda is repeated many times.
    texts = [f"ask {word} for Zelda at zq@mail.example about it" for word in ("once", "again", "later")]
    others = [f"number {i} is about a table and a lamp" for i in range(1000)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(make_docs(spark, texts + texts[:1] * 1000 + others)).collect()}
    assert not any("Zelda" in text for text in clean.values())
    assert all(clean[i] == text for i, text in enumerate(others, 1003))


def test_words_that_near_copies_share_stay(spark):
    # Made-up notices: near copies with one address, and texts written apart in which only the name recurs.
    notice = "the velvet harpsichord stands on the upper floor and may be seen every day from nine until noon by all who ask at {} for the key"
    notices = [notice.format("shop@mail.example") + f" number {i}" for i in range(40)]
    fillers = "apple river stone cloud happy table green music paper light".split()
    letters = [" ".join(fillers[(i * k + k) % 10] for k in range(1, 8)) + " about Zelda at zq@mail.example" for i in range(5)]
    others = [f"number {i} is about {' and '.join(fillers)}" for i in range(1000)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(make_docs(spark, notices + letters + others)).collect()}
    wanted = [t.replace("shop@mail.example", "[email]") for t in notices] + [t.replace("Zelda", "").replace("zq@mail.example", "[email]") for t in letters]
    assert [clean[i] for i in range(len(clean))] == wanted + others


def test_every_mention_of_a_telling_name_is_hidden(spark):
    # Made-up people and addresses: the name stands first, last, far from the address, twice, and without it.
    far = "this is about a table and a lamp " * 5
    texts = [f"Zelda {far}zq@mail.example", f"zq@mail.example {far}Zelda", f"a lamp, Zelda, {far}zq@mail.example and Zelda again",
             f"zelda.q@mail.example and zq@mail.example {far}(Zelda)", "this is a table about Zelda"]
    others = [f"this is number {i} and again about a table and a lamp" for i in range(1000)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(make_docs(spark, texts + others)).collect()}
    hidden = lambda text: text.replace("zelda.q@mail.example", "[email]").replace("zq@mail.example", "[email]").replace("Zelda", "")
    assert [clean[i] for i in range(len(clean))] == [*map(hidden, texts), *others]


def test_resampling_prefers_texts_like_the_targets(spark):
    good = [f"{PROSE} story {i}" for i in range(100)]
    junk = [f"$$ buy {i} now && cheap %% deal {i * 7} ## click" for i in range(100)]
    docs = make_docs(spark, good + junk + [None, ""])
    weighed = importance.weigh(docs, docs.where("doc_id < 30").select("doc_id")).checkpoint()
    threshold = importance.least_of_top(weighed, 100)
    chosen = {r.doc.doc_id for r in weighed.where(F.col("key") >= threshold).collect()}
    assert len(chosen) == 100 and len(chosen & set(range(100))) > 95
