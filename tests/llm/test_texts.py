"""Column functions over texts: encoding, secrets, benchmark passages, licenses, page text and preferences."""

import base64
import bz2
import gzip
import json
import lzma
import os
import random
import urllib.parse
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from autolake.llm import contamination, credentials, licenses, main_text, preferences
from autolake.llm.tokenization import WORD_VOCABULARY, WordBpe, encode_documents, token_digests

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def test_encoding_equals_the_tokenizers_library():
    bpe, library = WordBpe(json.load(open(VOCABULARY, encoding="utf-8"))), Tokenizer.from_file(VOCABULARY)
    rng = random.Random(3)
    texts = ["", " \n", "ΣΑΣ Straße İstanbul don't we'll 1234 !!!???", "x<|endoftext|>y <|startoftext|>", "日本語 é", "ha" * 300, "\0 a\0b"]
    texts += ["".join(rng.choice("abcdehinost'1é !") for _ in range(120)) for _ in range(400)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text).tolist() == ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(None).tolist() == []


def test_encoded_documents_keep_other_columns(spark, odd_dir):
    docs = spark.createDataFrame([(1, "The cat", "x"), (None, None, "y"), (1, "The cat", "x")], "doc_id long, text string, tokens string")
    rows = encode_documents(docs, VOCABULARY).collect()
    assert [(r.tokens, len(r.token_ids), r.decoded) for r in rows] == [("x", 2, "the</w> cat</w>"), ("y", 0, ""), ("x", 2, "the</w> cat</w>")]
    assert token_digests(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_secrets_in_wrapped_layers():
    secret = 'api_key = "abcDEF123456"'  # made up for the test
    wrapped = {
        "url": urllib.parse.quote(secret),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
        "base64": base64.b64encode(secret.encode()).decode(),
        "compressed": base64.b64encode(gzip.compress(secret.encode())).decode(),
        "nested": base64.b64encode(base64.b64encode(urllib.parse.quote(secret).encode())).decode(),
    }
    for text in wrapped.values():
        plain, found = credentials.find_secrets(f"see {text} there")
        assert not plain and len(found) == 1
        kind, start, end = found[0]
        assert kind == "assign" and 4 <= start < end <= 4 + len(text)
    plain, found = credentials.find_secrets("é " + secret + " AKIA" + "Q" * 16 + " " + "0f" * 12 + " password=abc")
    assert [k for k, _, _ in plain] == ["assign", "access", "hex"] and plain[0][1:] == (2, 2 + len(secret) - 1) and found == plain
    assert credentials.find_secrets(None) == credentials.find_secrets("") == ([], [])


def test_secrets_in_base64_over_several_lines_and_in_repeated_compression():
    secret = 'api_key = "abcDEF123456"'  # made up for the test
    noise = " ".join(str(n * n) for n in range(200))
    for width in (64, 76):
        for end in ("\n", "\r\n", "\n  "):
            for data in (f"{noise[:30]} {secret} {noise}".encode(), gzip.compress(f"{noise} {secret}".encode())):
                run = base64.b64encode(data).decode()
                text = "see: " + end.join(run[i : i + width] for i in range(0, len(run), width)) + "\nThe end"
                _, found = credentials.find_secrets(text)
                assert [kind for kind, _, _ in found] == ["assign"]
                part = "".join(text[found[0][1] : found[0][2]].split())
                assert part in run and (data[:2] == b"\x1f\x8b" or len(part) < 40)
    twice = base64.b64encode(zlib.compress(gzip.compress(gzip.compress(secret.encode())))).decode()
    assert credentials.find_secrets(f"see {twice} there") == ([], [("assign", 4, 4 + len(twice))])


def test_secrets_in_base64_after_a_path_or_prefix():
    secret = 'api_key = "abcDEF123456"'  # made up for the test
    noise = "".join(chr(97 + i * i % 26) for i in range(150))
    for prefix in ("/v1/", "a/", "id_", "x-", "some/long-path/with_parts/"):
        for data in (secret.encode(), gzip.compress(secret.encode())):
            run = base64.b64encode(data).decode().rstrip("=")
            _, found = credentials.find_secrets(f"see {prefix}{run} there")
            start = 4 + len(prefix)
            assert len(found) == 1 and start <= found[0][1] < found[0][2] <= start + len(run), prefix
        for data in (f"{noise[:30]} {secret} {noise}".encode(), gzip.compress(f"{noise} {secret}".encode())):
            for width in (64, 100):
                run = base64.b64encode(data).decode()
                text = f"see {prefix}" + "\n".join(run[i : i + width] for i in range(0, len(run), width)) + " there"
                assert len(credentials.find_secrets(text)[1]) == 1, (prefix, width)


def test_large_compressed_layers_are_scanned_in_pieces(monkeypatch):
    secret = 'api_key = "abcDEF123456"'  # made up for the test
    monkeypatch.setattr(credentials, "PIECE", 1000)
    monkeypatch.setattr(credentials, "OVERLAP", 100)
    for compress in (gzip.compress, zlib.compress, bz2.compress, lzma.compress, lambda data: gzip.compress(zlib.compress(data))):
        for before in (0, 985, 995, 3990):
            data = ("é" + "word " * 2000)[: before] + " " + secret + " word" * 3000
            run = base64.b64encode(compress(data.encode())).decode()
            assert credentials.find_secrets(f"see {run} there") == ([], [("assign", 4, 4 + len(run))])
            cut = base64.b64encode(compress(data.encode())[:-12]).decode()
            credentials.find_secrets(f"see {cut} there")


def test_redaction_merges_overlapping_secrets(spark):
    rows = spark.createDataFrame(
        [("é token=" + "0a" * 15 + " end",), ("nothing",), (None,), ("",)], "text string"
    ).select("text", credentials.secret_spans("text").alias("s")).select(credentials.redacted("text", "s.found").alias("out")).collect()
    assert [r.out for r in rows] == ["é [secret] end", "nothing", None, ""]


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (30, 15, 40)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (8, " ".join(items[0]))], "item_id int, text string")
    edited = list(items[0])
    edited[10], edited[20] = "other", "words"
    texts = [
        " ".join([word() for _ in range(500)] + edited + [word() for _ in range(500)]), "! ".join(items[1]).upper(),
        " ".join(items[2][:6]), " ".join(word() for _ in range(400)), None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = docs.select("doc_id", contamination.benchmark_overlaps("text", bench).alias("o")).orderBy("doc_id").collect()
    assert [[o.item_id for o in r.o] for r in rows] == [[0, 8], [1], [], [], [], []]
    assert (rows[0].o[0].first_word, rows[0].o[0].last_word, rows[0].o[0].agreeing) == (500, 529, 28)
    assert docs.select(F.size(contamination.benchmark_overlaps("text", bench.limit(0)))).distinct().first()[0] == 0


def test_short_benchmark_passages_with_a_word_replaced_anywhere(spark):
    item = [f"word{i}" for i in range(15)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    texts = [" ".join(["before", *item[:i], "other", *item[i + 1 :], "after"]) for i in range(15)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select(contamination.benchmark_overlaps("text", bench).alias("o")).collect()
    assert [[o.agreeing for o in r.o] for r in rows] == [[14]] * 15


def test_equal_benchmark_items_are_all_reported(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(20))
    bench = spark.createDataFrame([(1, text), (2, text.upper()), (3, text), (3, text)], "item_id int, text string")
    for size in (1_000_000, 10):
        monkeypatch.setattr(contamination, "BLOCK_WORDS", size)
        found = spark.createDataFrame([(text,)], "text string").select(contamination.benchmark_overlaps("text", bench).alias("o")).first().o
        assert sorted(o.item_id for o in found) == [1, 2, 3]


def test_license_notices_reflowed_and_edited(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 200)
    edited = mit.replace("free of charge", "without charge").replace("\n", "\n * ")
    texts = ["Some words.\nReleased under the MIT License.\nMore words.", "/* " + edited + " */ code", "The license of the trade was released.", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = [r.n for r in docs.select(licenses.license_notices("text").alias("n")).collect()]
    assert [[n.license for n in r] for r in rows] == [["MIT"], ["MIT"], [], [], []]
    assert texts[0][rows[0][0].start : rows[0][0].end] == "Released under the MIT License" and rows[1][0].coverage > 0.9


def test_repeated_license_notices_are_all_found(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 200)
    short = "Released under the MIT License."
    texts = [f"Some words.\n{short}\n{short}\nMore words.", f"{short} {short}", "\n\n".join(f"Part {i}\n{mit}" for i in range(4))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = [r.n for r in docs.select(licenses.license_notices("text").alias("n")).collect()]
    assert [[n.license for n in r] for r in rows] == [["MIT"] * 2, ["MIT"] * 2, ["MIT"] * 4]
    assert all(n.coverage == 1 for r in rows for n in r)


def test_close_licenses_are_told_apart(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
        "Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = next(text for name, text in licenses.TEMPLATES if name == "BSD-2-Clause")
    names = (
        "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission."
    )
    texts = {
        gnu.format("General Public License", "2"): ["GPL-2.0"], gnu.format("General Public License", "3"): ["GPL-3.0"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1"], gnu.format("Lesser General Public License", "3"): ["LGPL-3.0"],
        gnu.format("Affero General Public License", "3"): ["AGPL-3.0"], bsd: ["BSD-2-Clause"], f"{bsd}\n{names}": ["BSD-3-Clause"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "Released under the BSD License.": [],
    }
    for name, wording in licenses.TEMPLATES:
        texts.setdefault(wording.replace("*", ""), [name])
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select("text", licenses.license_notices("text").alias("n")).collect()
    assert {r.text: [n.license for n in r.n] for r in rows} == texts


def test_patience_alignment_keeps_order():
    a, b = "x a b c y d e".split(), "a b q c d z e".split()
    assert [a[i] for i, _ in licenses.align(a, b)] == ["a", "b", "c", "d", "e"]


def test_main_text_of_pages(spark):
    trees = main_text.fit_main_text(spark, pages=300)
    rows, labels = main_text.practice_nodes(100, seed=77)
    assert ((trees.probability(rows) > 0.5) == labels).mean() > 0.97
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>"
        "<div class=sidebar><p>Aside text.</p></div><article><h1>A &amp; B</h1><p>One\n two<br>three.<p><b>Four.</b></p>"
        "<div class=comments><p>Nice one!</p></div></article><form><label>Mail</label></form><footer>&copy; x</footer>"
    )
    assert main_text.extract([page, None, "", "<p>"], trees) == ["A & B\nOne two three.\nFour.", "", "", ""]


def test_main_text_among_mixed_names_and_plain_elements(spark):
    trees = main_text.fit_main_text(spark)
    lines = [f"Sentence number {i} of the story, which goes on for a while, has commas, and ends here." for i in range(6)]
    story = "<h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in lines)
    menu, closing = "<div><a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact us</a></div>", "<div>Copyright 2020 Some Company</div>"
    pages = [
        f"<div class='post-with-sidebar'>{story}</div><div class=sidebar><p>Other things</p></div>",
        f"<body class='has-sidebar'><div class='content-sidebar-wrap'><main class=content>{story}</main><aside class=sidebar>Other</aside></div>",
        f"{menu}<div>{story}</div>{closing}",
        f"<div>{menu}<div>{story.replace('<p>', '<div>').replace('</p>', '</div>')}</div>{closing}</div>",
    ]
    assert main_text.extract(pages, trees) == ["\n".join(["Title", *lines])] * len(pages)


def test_deeply_nested_pages_are_read_in_linear_time():
    depth = 100_000
    nodes = main_text.read_page("<div>" * depth + "x" + "</div>" * depth + "<p>y")
    assert len(nodes) == depth + 2 and nodes[-1].parent == 0 and nodes[-2].depth == depth


def test_silent_elements_without_end_tag_hide_only_themselves():
    pages = {
        "<html><head><title>T</title><meta x><body><p>Text</p>": "Text",
        "<head><script>a</script><noscript><img src=x></noscript><p>Text</p>": "Text",
        "<head><title>T</title>Text": "Text",
        "<head><title>T</title></head><div><svg><path></div><p>Text</p>": "Text",
        "<svg><g><p>Text</p>": "Text",
        "<div><object><div>no</div><p>no</div><p>Text</p>": "Text",
        "<section><noscript><p>no</p></section>Text": "Text",
        "<div><noscript><div>no</div>no</noscript>Text</div>": "Text",
        "<svg><foreignObject><p>no</p></foreignObject></svg>Text": "Text",
    }
    for page, text in pages.items():
        assert "".join(t for node in main_text.read_page(page) for _, t in node.text) == text, page


def test_rejected_nodes_have_no_kept_descendants():
    nodes = main_text.read_page("<div><p>a</p><div><p>b</p></div></div><p>c</p>")
    kept = main_text.decode(nodes, [0.9, 0.1, 0.2, 0.1, 0.6, 0.9])
    assert all(kept[n.parent] or not k for n, k in zip(nodes, kept, strict=True) if n.parent >= 0)
    assert kept.tolist() == [True, False, False, False, False, True]


def test_preference_pairs(spark):
    # Conversations made up for the test.
    start = [("user", "Hi"), ("assistant", "Hello")]
    rows = [
        (1, start + [("user", "2+2?"), ("assistant", "4")], start + [("user", "2+2?"), ("assistant", "5"), ("user", "no")]),
        (2, start, start), (3, None, start), (4, [], []), (5, start, start[:1]),
    ]
    pairs = spark.createDataFrame(rows, "pair_id int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    out = {r.pair_id: r for r in preferences.format_preferences(pairs).collect()}
    assert {k: r.n_shared for k, r in out.items()} == {1: 3, 2: 2, 3: 0, 4: 0, 5: 1}
    one = out[1]
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n2+2?<|end|>\n"
    assert [one.chosen[m.start : m.end] for m in one.chosen_mask] == ["4<|end|>\n"]
    assert [one.rejected[m.start : m.end] for m in one.rejected_mask] == ["5<|end|>\n"]
    assert out[2].chosen == out[2].rejected == "" and out[3].chosen == "" and out[5].rejected == ""
