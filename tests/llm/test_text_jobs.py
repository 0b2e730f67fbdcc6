"""The text jobs on small made-up rows, odd ones included, against plain restatements."""

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from farebox.llm import archives, dialogues, fingerprints, leaks, main_text, mixing, passages, quality, tokens
from farebox.llm.tables import Steps

DOCS = "doc_id bigint, text string, source string, row int"


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 8))) for _ in range(n))


def test_each_speaker_gets_a_perspective(spark):
    # A made-up chat of three people; the repeated message counts once.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi <|im_end|>"), (1, 2, "bo b", None), (1, 3, "ana", "Bye"), (1, 3, "ana", "Bye"), (2, 0, "system", "x"), (None, None, None, "alone")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(r.conv_id, r.speaker): r for r in dialogues.speaker_perspectives(chats).collect()}
    assert set(found) == {(1, "ana"), (1, "bo b"), (None, "unknown")}
    ana = found[1, "ana"]
    assert [ana.rendered[a:b] for a, b in ana.train_spans] == ["Hi < |im_end|><|im_end|>\n", "Bye<|im_end|>\n"]
    assert "user name=bo_b\n" in ana.rendered and ana.rendered.startswith("<|im_start|>system\nBe kind.")
    assert [found[1, "bo b"].rendered[a:b] for a, b in found[1, "bo b"].train_spans] == ["<|im_end|>\n"]
    assert dialogues.speaker_perspectives(chats.limit(0)).collect() == []


def test_parts_of_long_dialogues_make_up_the_whole(spark):
    # Made-up chats: one of 600 turns in which some people are silent for long, one with messages without a turn.
    draw = random.Random(13)
    rows = [(1, i, "system" if i % 250 == 0 else "eve" if i == 3 else draw.choice(["ana", "bob"]), words(draw, draw.randrange(6))) for i in range(600)]
    rows += [(2, 0, "ana", "Hi"), (2, None, "bob", "Lost"), (2, -1, "system", "Be kind."), (3, 0, "eve", "Hm"), (4, 5, "ana", "x" * 300_000)]
    chats = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, speaker string, part int")

    def texts(part_turns):
        found = {}
        in_order = sorted(dialogues.speaker_perspectives(chats, part_turns).collect(), key=lambda r: (r.part is None, r.part))
        for r in in_order:
            text, spans = found.get((r.conv_id, r.speaker), ("", []))
            assert r.begin == len(text)
            found[r.conv_id, r.speaker] = text + r.rendered, spans + [tuple(s) for s in r.train_spans]
        return found, len(in_order)

    (whole, n_whole), (split, n_split) = texts(10_000), texts(64)
    assert n_whole == 3 + 2 * 3 + 1 + 1 and n_split == 3 * 10 + 2 * 3 + 1 + 1
    assert set(whole) == {(1, "ana"), (1, "bob"), (1, "eve"), (2, "ana"), (2, "bob"), (3, "eve"), (4, "ana")}
    assert split == whole
    for speaker in ("ana", "bob", "eve"):
        text, spans = whole[1, speaker]
        assert [text[a:b] for a, b in spans] == [f"{t}<|im_end|>\n" for c, _, who, t in rows if (c, who) == (1, speaker)]


def test_quality_is_learned_and_carries_other_columns(spark):
    draw = random.Random(3)
    rows = [(i, f"{words(draw, 20)} {'click here now' if i % 2 else 'we have shown that'} {words(draw, 20)}", "a", i) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = quality.fit_quality(docs.selectExpr("doc_id key", "text", "if(doc_id < 300, 1 - row % 2, null) label"))
    scored = quality.score_quality(docs.where("doc_id >= 300").union(spark.createDataFrame([(None, None, None, None)], DOCS)), weights).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score > 0.5) == (r.doc_id % 2 == 0) for r in scored if r.doc_id]) > 0.95
    assert not quality.fit_quality(docs.selectExpr("doc_id key", "text", "1 label").limit(0)).any()


def test_archives_return_what_was_written(spark):
    draw = random.Random(4)
    long = words(draw, 400) + " é"
    rows = [(i, f"http://example.com/{i}", words(draw, 80)) for i in range(80)] + [(100, None, long), (101, "u\r\nv", long), (102, "u", long), (103, "u", "short"), (104, "u", "short"), (105, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    steps = Steps(spark, "test")
    written = steps.save(archives.write_archives(pages, steps.path("warc")), "written")
    found = {r.page_id: r for r in archives.read_archives(written).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        copy = html == long and page_id != 102
        assert (r.record_type, r.refers_to, r.html) == (("revisit", 102, None) if copy else ("response", None, html or ""))
    empty = steps.save(archives.write_archives(pages.limit(0), steps.path("warc")), "written")
    assert archives.read_archives(empty).collect() == []


def test_damaged_archives_are_refused():
    record = archives.page_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    packed = zstandard.ZstdCompressor().compress
    assert [r.payload for r in archives.read_records(io.BytesIO(packed(record) * 2), piece=7)] == [b"payload"] * 2
    # Deliberately damaged copies of the record.
    for damaged in (packed(record)[:-3], packed(record.replace(b"payload", b"pay")), packed(record.replace(b"payload", b"PAYLOAD")), packed(b"nothing\r\n\r\n")):
        with pytest.raises(ValueError):
            list(archives.read_records(io.BytesIO(damaged)))


def test_main_text_leaves_out_side_matter():
    # A made-up page.
    page = """<html><head><title>T</title><script>x("</p>")</script></head><body class="with-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site to make it better for everybody.</div>
    <main><article><header><h1>A &amp; B</h1></header><p>One<b>two</b><br>three &eacute; <p>Four</p><div class="ad">Buy this</div>
    <form>Your mail <input name=m></form><section class="comments"><p>First comment of a reader</p></section></article></main><aside>More</aside><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "A & B\n\nOnetwo three é\n\nFour"
    assert main_text.main_text("") == main_text.main_text("<nav>Home") == ""
    table = np.array([line.split() for line in main_text.EXAMPLES.strip().splitlines()], float)
    assert (main_text.classify(main_text.block_tree(), table[:, :-1]) == table[:, -1]).mean() > 0.9


def test_main_text_within_layout_wrappers_and_after_an_open_head():
    # Made-up pages.
    text = "The river rose again last night and " * 6 + "fell."
    side = '<div class="sidebar"><p>About the writer of these lines and his many other hobbies</p></div><section class="comments"><p>I have seen this river too</p></section>'
    for wrapped in (f"<main><p>{text}</p></main>", f"<article><p>{text}</p></article>", f"<div><p>{text}</p></div>"):
        for name in ("content-sidebar-wrap", "has-sidebar"):
            assert main_text.main_text(f'<body><form><nav>Home</nav><div class="{name}">{wrapped}{side}</div><footer>Us</footer></form>') == text
    assert main_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><style>p {{}}</style><body><p>{text}</p>") == text
    comments = f'<section class="comments"><article><p>{text} {text}</p></article></section>'
    assert main_text.main_text(f"<article><p>{text}</p></article>{comments}") == text


def test_main_text_without_marked_regions():
    # Made-up pages: links of a menu, to other stories and at the end, none of them in an element that says so.
    text = "The river rose again last night and " * 6 + "fell."
    assert main_text.main_text(f"<body><p><a href=/>News</a></p><h1>The river</h1><p>{text}</p><p>It was late.</p><p><a href=/c>Contact</a></p>") == f"The river\n\n{text}\n\nIt was late."
    assert main_text.main_text(f"<body><nav><a href=/>All the news of this town</a></nav><p>{text}</p><p><a href=/c>Contact</a></p><p>(c) Us</p>") == text
    assert main_text.main_text(f"<article><h1><a href=/r>The river rises again</a></h1><p>{text}</p></article>") == f"The river rises again\n\n{text}"
    assert main_text.main_text(f"<body><p>{text}</p><p>Yes.</p><p>It was late.</p><p><a href=/c>Contact</a></p><p>(c) Us</p>") == f"{text}\n\nYes.\n\nIt was late."
    stories = "<ul><li><a href=/1>Ten bridges that you should see this year</a></li><li><a href=/2>Why rain is wet</a></li><li><a href=/3>Boats</a></li></ul>"
    for around in ("article", "main", "div"):
        assert main_text.main_text(f"<body><{around}><h1>The river</h1><p>{text}</p>{stories}<p>See <a href=/4>our map of the town</a> for all the roads that are closed.</p><p>{text}</p></{around}>") == (
            f"The river\n\n{text}\n\nSee our map of the town for all the roads that are closed.\n\n{text}"
        )


def test_main_text_of_null_empty_and_very_long_pages(spark):
    long = " ".join(["word"] * 200_000)
    pages = spark.createDataFrame([(1, "u", f"<p>{long}</p>", "clash")], "page_id bigint, url string, html string, text string")
    assert [r.text for r in main_text.extract_main_text(pages).collect()] == [long]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_main_text_of_null_pages(spark):
    rows = spark.createDataFrame([(1, None, None), (None, "u", "<p>" + "word " * 30)], "page_id bigint, url string, html string")
    assert {(r.page_id, r.n_chars) for r in main_text.extract_main_text(rows).collect()} == {(1, 0), (None, 149)}


def test_fingerprints_of_equal_and_edited_texts(spark):
    draw = random.Random(5)
    texts = [words(draw, 60) for _ in range(30)] + [None, "", "x"]
    rows = [(i, t, "a", 0) for i, t in enumerate(texts)] + [(90, texts[3], "a", 0), (91, texts[3], "a", 0)]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, DOCS).repartition(4)).collect()}
    in_order = sorted(((i, t or "") for i, t, *_ in rows), reverse=True)
    for (i, text), (_, after) in zip(in_order, in_order[1:] + in_order[:1]):
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert found[3].fingerprint == found[90].fingerprint != found[4].fingerprint
    assert found[91].near_next == 1.0
    assert fingerprints.compare_with_edits(spark.createDataFrame([], DOCS)).collect() == []


def test_token_file_answers_like_a_list():
    ids = np.random.default_rng(6).integers(0, 300, 5000).astype("<u4")
    file = tokens.TokenFile(tokens.TokenFile.build([5, None], [ids[:70], ids[70:]]))
    assert file.doc_ids == [5, None] and file.ends.tolist() == [70, 5000]
    assert (file.access(np.arange(5000)) == ids).all() and (file.all() == ids).all()
    for token in (0, 17, 299, 300, 70_000):
        assert file.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert file.count(token, 100, 4321) == (ids[100:4321] == token).sum()


def test_words_encode_as_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(10)
    texts = ["", " \n", "It's  3.14\tÉTÉ e\u0301 \u0301x\n\u0301y", "a\x1cb\xa0c\u2003d\x0be\x85f", "x<|endoftext|>y <|startoftext|> z", "ΟΔΟΣ Σ İI \U0001f600\u200d", "DON'T 'S 's don 't", "a \x01 b\x01c \x01\x01"]
    texts += ["".join(draw.choices("aB '.é\n\t\x1f\u0301\xa0中1<|>", k=50)) for _ in range(300)]
    with open(path, encoding="utf-8") as file:
        encoder = tokens.Encoder(file.read())
    whole = Tokenizer.from_file(path)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        ids, starts = encoder(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected


def test_token_files_keep_documents_in_order(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(0, 50_000, n).astype("<u4").tobytes(), 4) for i, n in zip([*range(40), 7, None], [*rng.integers(1, 900, 40).tolist(), 3, 2])]
    steps = Steps(spark, "test")
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids binary, width int").repartition(5)
    files = steps.save(tokens.write_token_files(encoded, steps.path("files"), file_tokens=1000), "written")
    found = sorted(tokens.read_token_files(files).collect(), key=lambda r: r.start)
    in_order = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    start = 0
    for r, (doc_id, ids, _) in zip(found, in_order, strict=True):
        assert tuple(r) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_texts_are_tokenized_and_read_back(spark, monkeypatch):
    # Made-up texts: null, empty, long and repeated ones, and a repeated id.
    draw = random.Random(11)
    rows = [(5, words(draw, 30_000)), (3, None), (4, ""), (3, "It's"), (8, "same words"), (9, "same words"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in rows], "doc_id bigint, text string, width int, ids string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    ids = sorted(((-1 if i is None else i, whole.encode(t or "", add_special_tokens=False).ids + [tokens.END_ID]) for i, t in rows), key=lambda r: (r[0], np.array(r[1], "<u2").tobytes()))
    start, expected = 0, []
    for doc_id, own in ids:
        expected.append((None if doc_id < 0 else doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert sorted(map(tuple, tokens.tokenized(docs, path).collect()), key=lambda r: r[1]) == expected
    assert tokens.tokenized(docs.limit(0), path).collect() == []


def test_changed_questions_are_found(spark):
    # Made-up questions; the second document has other values, the third inconsistent ones.
    item = "Yesterday the farmer Miller sold 12 kg of apples and 12 kg of pears to the baker, how much fruit did he carry?"
    docs = [(1, f"so {item} yes"), (2, item.replace("12 kg", "57 pounds").replace("Miller", "Jones")), (3, item.replace("12 kg", "57 kg", 1)), (4, "Nothing of the kind stands here, only 12 kg of other words."), (5, None), (6, "")]
    benchmark = [(1, item), (1, item), (2, "the"), (3, None), (4, "Which colour has snow?")]
    found = leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(benchmark, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found.collect()) == [(1, 1, True), (2, 1, False)]
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), none).collect() == []


def test_numbers_in_words_are_numbers(spark):
    # Made-up questions.
    item = "Every morning the baker at the corner sells fifteen loaves of bread and seventy-one rolls to the people of the street"
    docs = [(1, item.replace("fifteen", "twelve")), (2, item.replace("seventy-one", "19")), (3, item.replace("fifteen", "fresh"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = {r.doc_id: r.exact for r in leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()}
    assert found[1] is False and found[2] is False


def test_replacements_may_have_other_lengths_and_begin_sentences(spark):
    # Made-up questions.
    names = "Miller took the early train to the old harbour. Miller then bought some bread for his two sisters. Miller gave half of it to the hungry gulls. How much was left?"
    number = "After a long walk through the quiet valley the farmer found 5 baskets of ripe plums under a tree and shared them with all the children of the village school"
    docs = [(1, names.replace("Miller", "Jones")), (2, names.replace("Miller", "Anna Jones")), (3, number.replace("5", "3.5")), (4, number.replace("5", "1,200")), (5, number.replace("5", "5 very large"))]
    benchmark = spark.createDataFrame([(1, names), (2, number)], "item_id bigint, text string")
    found = leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.place) for r in found) == [(1, 1, 0), (2, 1, 0), (3, 2, 0), (4, 2, 0), (5, 2, 0)]


def test_targets_share_the_excess():
    assert mixing.targets([10, 100, 100], [1, 2, 3]) == pytest.approx([30, 72, 108])
    assert mixing.targets([0, 0], [1, 2]) == [0, 0] and mixing.targets([], []) == []


def test_shards_split_quotas_exactly():
    quotas = np.array([1000, 1, 0, 3072])
    drawn = [mixing.shard_quotas(quotas, 7, shard, 1) for shard in range(7)]
    ends = np.zeros(4, int)
    for start, length in drawn:
        assert (start == ends).all()
        ends = start + length
    assert (ends == quotas).all()


def test_mix_meets_targets_and_keeps_columns(spark):
    draw = random.Random(8)
    rows = [(i, words(draw, draw.randrange(1, 40)), ["a", "b", "c", None][min(i % 9, 3)], i) for i in range(900)] + [(900, None, "a", None), (None, "\t\n", "b", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    plan = mixing.plan_mix(docs, shard_words=3_000).collect()
    assert sorted(r["size"] for r in plan) == sorted(len((t or "").split()) for _, t, *_ in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * len(r.draws) for r in own) - own[0].target) <= 40
    mixed = mixing.mix_documents(docs, shard_words=3_000)
    assert mixed.columns == docs.columns
    assert sorted(r.row for r in mixed.where("row is not null and doc_id is not null").collect()) == sorted(r.doc_id for r in plan for _ in r.draws if r.doc_id is not None and r.doc_id != 900)
    assert mixing.mix_documents(docs.limit(0)).collect() == []


def test_shared_passages_are_found_within_lines(spark):
    draw = random.Random(9)
    passage = words(draw, 60)
    rows = [(i, f"{words(draw, 50)} {passage} {words(draw, 50)}", "a", 0) for i in range(6)] + [(i, words(draw, 120), "a", 0) for i in range(6, 30)] + [(30, None, "a", 0), (31, "", "a", 0)]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found} == set(range(6))
    assert all(rows[r.doc_id][1][r.begin : r.end] in passage for r in found)
    assert {r.doc_id for r in found if not r.removed} == {0}
    assert passages.repeated_passages(spark.createDataFrame([], DOCS)).collect() == []
