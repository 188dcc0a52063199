"""Corpus operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import collections
import datetime
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from rotolake.llm import (arrow_text, chat, contamination, counting, exact, jobs, languages, near, packing,
                          pseudonyms, repeats, secrets, tokens)

SCHEMA = "doc_id long, text string, row long, _key string, number int"
DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("abcdefgh") for _ in range(DRAW.randint(1, 7))) for _ in range(400)]


def prose(count, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base, long = prose(200, 1), prose(3000, 2)
    changed = base.split()
    changed[50] = "other"
    return [(1, base), (2, base.upper()), (3, " ".join(changed)), (4, None), (5, ""), (None, "no id"), (7, "É É a"),
            (8, "é é a"), (9, long), (10, long + " end"), (11, prose(60, 3) + "\n" + base[100:900] + "\t" + prose(9, 4)),
            (12, "!!! 123"), (13, base), (13, base), (14, "a")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null and repeated ids, repeated rows, and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 0, "x", 1) for i, t in texts], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, nothing):
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), t or "")].append(i)
    rows = exact.exact_duplicates(docs).collect()
    want = collections.Counter((i, max(v, key=lambda x: x or -1), len(v), hashlib.sha256(t.encode()).hexdigest())
                               for t, v in groups.items() for i in v)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert exact.exact_duplicates(nothing).collect() == []


def test_repeated_passages(docs, texts, nothing):
    order = [(1 << 63 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first = {}
    for i, words in sorted(order):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    want = collections.Counter()
    for i, words in order:
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(k, k + 50)}
        want[None if i == 1 << 63 else i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert collections.Counter(map(tuple, repeats.without_repeats(docs).collect())) == want
    assert repeats.without_repeats(nothing).collect() == []


def test_near_duplicates(docs, nothing):
    rows = near.near_duplicates(docs).collect()
    groups = collections.defaultdict(set)
    for r in rows:
        groups[r.class_id].add(r.doc_id)
    assert groups[1] == {1, 2, 3, 13} and groups[9] == {9, 10} and groups[11] == {11}
    assert groups[4] == {4} and groups[5] == {5}
    assert sum(r.kept for r in rows if r.class_id == 1) == 1 and len(rows) == docs.count()
    assert near.near_duplicates(nothing).collect() == []


def test_near_duplicates_in_a_large_group(spark):
    base = prose(300, 8).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 80):
        words = list(base)
        words[3 * i] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and {r.class_size for r in found} == {80}


def test_near_copies_on_one_template_are_all_found(spark):
    """Made-up letters on one template; each has a near copy, and most share buckets with many others."""
    draw = random.Random(1)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    rows = []
    for i in range(400):
        words = list(base)
        for name, changes in (("a", 5), ("b", 2)):
            for at in draw.sample(range(300), changes):
                words[at] = f"{name}{i}x{at}"
            rows.append((len(rows), " ".join(words)))
    found = {r.doc_id: r.class_id for r in near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(0, len(rows), 2) if found[i] != found[i + 1]] == []


def test_benchmark_passages_with_replaced_words(spark, docs, nothing):
    item = prose(30, 20).split()
    other = list(item)
    other[9] = "changed"
    leaks = spark.createDataFrame([(1, prose(40, 21) + " " + " ".join(item) + "."), (2, " ".join(other).upper()),
                                   (2, " ".join(other).upper()), (3, prose(90, 22)), (4, None), (5, " ".join(item[:5]))],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "too short")],
                                      "item_id long, text string")
    found = contamination.contaminated(leaks, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)} and len(found) == 2
    assert contamination.contaminated(nothing, benchmark).collect() == []
    assert contamination.contaminated(docs, benchmark.limit(0)).collect() == []


def test_benchmark_passages_wherever_words_were_replaced(spark):
    allowed = {3: 0, 7: 0, 8: 1, 10: 2, 12: 2, 13: 2}
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in allowed}
    rows, leaks = [], set()
    for size, item in items.items():
        for count in range(allowed[size] + 2):
            for places in itertools.combinations(range(size), count):
                for before in ("a", "a b"):
                    if count <= allowed[size]:
                        leaks.add((len(rows), size))
                    rows.append((len(rows), " ".join([before, *("new" if i in places else w for i, w in enumerate(item)), "c"])))
    found = contamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks


def test_secrets(spark, nothing):
    # Credentials made up for this test.
    key, code = "AKIA" + "Q7" * 9, "3f9a" * 7
    text = f"é Token = \"abc123.x\" secret=token:abcdef {key} {code} password: short ok wordwordwordwordwordword"
    rows = secrets.secret_spans(spark.createDataFrame([(1, text), (2, None), (2, None)], "doc_id long, text string")).collect()
    spans = {(s.kind, text[s.start:s.end]) for s in rows[0].known}
    assert spans == {("assign", 'Token = "abc123.x'), ("access", key), ("hex", code)}
    assert rows[1].spans == rows[2].spans == [] and secrets.secret_spans(nothing).collect() == []
    random_text = "x9Kq2LmZ7pWv4RtB8nYc3"
    bits = spark.createDataFrame([(1, f"a {random_text} b 2024-01-01-2024-01-01-00 abababababababababab12")], "doc_id long, text string")
    found = secrets.secret_spans(bits).first().spans
    assert [bits.first().text[s.start:s.end] for s in found] == [random_text]


def test_highest_entropy_matches_a_recount(spark):
    def recount(text, window):
        parts = [text[i:i + window] for i in range(len(text) - window + 1)]
        return max(-sum(n / window * np.log2(n / window) for n in collections.Counter(p).values()) for p in parts)
    values = ["".join(DRAW.choice("abc123") for _ in range(n)) for n in (20, 21, 45)]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    found = [r[0] for r in rows.select(secrets._highest_entropy(rows.v, 20)).collect()]
    assert np.allclose(found, [recount(v, 20) for v in values])


def test_dialogues_from_every_side(spark):
    # Chat turns made up for this test.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind"), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bob", "Yo"), (1, 2, "Bob", "Yo"),
         (1, 3, None, None), (2, 0, "system", "alone")], "conv_id long, turn int, role string, text string")
    rows = {r.assistant: r for r in chat.perspectives(turns).collect()}
    assert set(rows) == {"Ann", "Bob", "unknown"}
    bob = rows["Bob"]
    assert [m.role for m in bob.messages] == ["system", "user", "assistant", "user"]
    assert [bob.rendered[s.start:s.end] for s in bob.trained] == ["Yo<|end|>\n"]
    assert "<|user name=Ann|>\nHi < |end|><|end|>" in bob.rendered
    assert chat.perspectives(turns.limit(0)).collect() == []


def test_later_parts_of_a_dialogue_keep_instructions_and_context(spark):
    # Chat turns made up for this test.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "system", "Be brief")] + [
        (1, i, ("Ann", "Bob")[i % 2], f"turn {i}") for i in range(2, 700)]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.part, r.assistant) for r in rows) == [(p, n) for p in range(3) for n in ("Ann", "Bob")]
    trained = []
    for row in rows:
        told = [m.content for m in row.messages]
        if row.part:
            start = 256 * row.part
            assert told[0] == "Be brief" and row.messages[0].role == "system"
            assert told[1:34] == [f"turn {i}" for i in range(start - chat.CONTEXT_TURNS, start + 1)]
        trained += [row.rendered[s.start:s.end].split("<|")[0] for s in row.trained]
    assert sorted(trained) == sorted(text for *_, name, text in turns if name != "system")


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_cached_encoding_equals_the_library(name):
    from tokenizers import Tokenizer
    odd = ["", " ", "a  b", "a   b ", "x \n y", "\n\n z", "it's <|endoftext|>  b", "a b  　c", "né.,!? 12 34",
           "don't!!", "é ́", prose(50, 5), "tab\t tab", " lead", "trail  ", "ΑΣ Σ", "a\x1cb \x1c c"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found = tokens.Encoder(jobs.tokenizer_file(name)).encode(odd)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_counts_and_packing(docs, texts, nothing):
    from tokenizers import Tokenizer
    counted = counting.token_counts(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER)).collect()
    assert collections.Counter((r.doc_id, r.n_bytes) for r in counted) == \
        collections.Counter((i, len((t or "").encode())) for i, t in texts)
    definition = jobs.tokenizer_file(jobs.BYTE_TOKENIZER)
    plain = Tokenizer.from_str(definition)
    rows = packing.packed_sequences(docs, definition, per_group=5).toPandas()
    ids = collections.Counter()
    for i, t in texts:
        all_ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        for end in range((len(all_ids) - 1) % 1024 + 1, len(all_ids) + 1, 1024):
            start = max(0, end - 1024)
            ids[str(i), start, end - start, zlib.crc32(all_ids[start:end].tobytes())] += 1
    names = [str(None if pd.isna(i) else int(i)) for i in rows.doc_id]
    assert collections.Counter(zip(names, rows.start, rows.length, rows.ids_crc32)) == ids
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.packed_sequences(nothing, definition).collect() == []


def test_packing_keeps_large_ids_beside_null(spark):
    ids = [2 ** 60 + 1, 2 ** 60 + 3, None]
    docs = spark.createDataFrame([(i, "a text") for i in ids], "doc_id long, text string").coalesce(1)
    rows = packing.packed_sequences(docs, jobs.tokenizer_file(jobs.BYTE_TOKENIZER)).collect()
    assert {r.doc_id for r in rows} == set(ids)


def test_packing_improves_best_fit():
    lengths = np.random.default_rng(1).integers(200, 601, 3000)
    bins, _ = packing.pack(lengths, 1024)
    assert np.bincount(bins, lengths).max() <= 1024
    assert bins.max() + 1 < len(packing._best_fit(lengths.tolist(), 1024))


def test_languages(spark, nothing):
    draw = random.Random(3)
    parts = {"xx": ["ka", "ki", "tok", "ku"], "yy": ["ßa", "mel", "oun", "ra"]}

    def text(language, count):
        return " ".join("".join(draw.choice(parts[language]) for _ in range(draw.randint(1, 4))) for _ in range(count))
    model = languages.train(pd.DataFrame([(text(k, 60), k) for k in parts for _ in range(20)], columns=["text", "language"]))
    rows = spark.createDataFrame([(1, text("xx", 40)), (2, text("yy", 300)), (3, text("xx", 30) + " " + text("yy", 60)),
                                  (4, None), (5, "12 … !")], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.label_languages(rows, model).collect()}
    assert [found[i].language for i in range(1, 6)] == ["xx", "yy", "yy", "und", "und"]
    assert abs(found[3].score - 2 / 3) < 0.05 and found[4].score == 0
    assert languages.label_languages(nothing, model).collect() == []
    empty = languages.fit(nothing.withColumnRenamed("_key", "lang"), ~jobs.held_out())
    assert languages.label_languages(rows, empty).first().language == "und"


def test_pseudonyms_keep_format_and_can_be_undone():
    # Personal data made up for this test.
    text = "4539578763621486 on 2023-02-28 from 10.0.0.1, +1 (319) 555-5132, 123-45-6789, Ann.b7@mail.example"
    new, found = pseudonyms.replaced(text, b"key")
    assert found == {"card": 1, "date": 1, "address": 1, "phone": 1, "social": 1, "mail": 1}
    card, day = re.match(r"([0-9]{16}) on (\S+) from", new).groups()
    assert card[0] == "4" and pseudonyms._check_digit(card[:-1]) == card[-1] and datetime.date.fromisoformat(day)
    assert pseudonyms.replaced(text, b"key")[0] == new != pseudonyms.replaced(text, b"other")[0]
    left = "4539578763621487 2023-02-30 999.1.1.1 version 2.0 (2004)"
    assert pseudonyms.replaced(left, b"key") == (left, {})
    for size in (2, 10, 1000):
        all_new = [pseudonyms.permuted(n, size, b"k", "t") for n in range(size)]
        assert sorted(all_new) == list(range(size))
        assert [pseudonyms.permuted(n, size, b"k", "t", undo=True) for n in all_new] == list(range(size))


def test_pseudonyms_of_phone_numbers_with_any_codes():
    # Phone numbers made up for this test.
    values = ["+1 (017) 555-7713", "(319) 055-5132", "119-155-0000", "999 199 9999", "200.000.0000", "199-999-9999",
              "319-555-5132"]
    for value in values:
        new, found = pseudonyms.replaced(value, b"key")
        assert found == {"phone": 1} and new != value
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", value)
        number, size = pseudonyms._read_phone(new)
        old = pseudonyms.permuted(number, size, b"key", "phone", undo=True)
        assert pseudonyms._write_phone(old, new) == value


@pytest.mark.parametrize("text", [
    "{} 12/26", "{} 5 items", "2 {}", "2024 {}", "12 {} 12/26", "{}-1234", "{} 123", "{} {}", "no. 77 {}, 3"])
@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004"])
def test_card_numbers_next_to_other_numbers(text, card):
    # Well-known card numbers for trials, no real ones.
    new, found = pseudonyms.replaced(text.replace("{}", card), b"key")
    assert found == {"card": text.count("{}")} and card not in new
    around = re.escape(text).replace(r"\{\}", re.sub("[0-9]", "[0-9]", card))
    assert re.fullmatch(around, new)


def test_values_after_a_number_that_is_no_card():
    # A date and a phone number made up for this test.
    new, found = pseudonyms.replaced("7654321 2023-02-28, 1234567 319-555-5132", b"key")
    assert found == {"date": 1, "phone": 1} and "2023-02-28" not in new and "5132" not in new


def test_words_of_sliced_columns():
    import pyarrow as pa
    column = pa.array(["skip", "one two", None, "", "x" * 5000 + " y"]).slice(1)
    words = arrow_text.words(column, arrow_text.NOT_SPACE)
    assert words.first.tolist() == [0, 2, 2, 2, 4]
    same = arrow_text.words(pa.array(["two"]), arrow_text.NOT_SPACE)
    assert words.hash[1] == same.hash[0]
