"""Corpus operators on small made-up texts, against plain restatements of what they compute."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from uvlake.llm import (
    decontaminate,
    near_duplicates,
    ordinal,
    packing,
    passages,
    personal_data,
    queries,
    quotes,
    rules,
    simple8b,
)
from uvlake.llm.vocabulary import TokenIds

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, source string, score double"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts with nulls, copies, odd white space and one very long text."""
    line = words(1, 60)
    return [None, "", " ", "one", line, line, line + "\n" + words(2, 30), words(3, 20) + "\n" + line,
            "a  b\t c\n\n d ", "<|endoftext|> x", words(4, 20_000), "É!! ▁   \U0001f642 " * 9]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns that share names with results."""
    return spark.createDataFrame([(k, text, None, 1.0) for k, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_the_library(texts, name):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(FOLDER, name))
    encoder, rng = TokenIds(os.path.join(FOLDER, name)), random.Random(1)
    mixed = ["".join(rng.choice(" \n\tab.,'s1éÉß") for _ in range(30)) for _ in range(500)]
    # Letters whose lower case has an accent of its own, and other rare ones.
    mixed += ["".join(rng.choice(" ,.aİıßŉǰΐſK’1\u0307") for _ in range(12)) for _ in range(2000)]
    for text in [*filter(None, texts), *mixed]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_of_texts_equal_the_library(texts, name, monkeypatch):
    """The mixed texts are made up; few pieces are remembered, so that most are dropped and met again."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from uvlake.llm import vocabulary
    monkeypatch.setattr(vocabulary, "KNOWN_PIECES", 300)
    library, rng = Tokenizer.from_file(os.path.join(FOLDER, name)), random.Random(4)
    encoder = TokenIds(os.path.join(FOLDER, name))
    signs = [" ", "\n", "a", "b", "'s", ".", ",", "1", "é", "\t", "\x1c", "\u0301", "\xa0", "<|endoftext|>"]
    mixed = ["".join(rng.choices(signs[:rng.choice([5, 9, 14])], k=rng.randrange(10))) for _ in range(3000)]
    mixed += [text or "" for text in texts]
    for at in range(0, len(mixed), 200):
        batch = mixed[at:at + 200]
        ids, sizes = encoder.encode_all(pa.array(batch), 7)
        expected = [[*library.encode(text, add_special_tokens=False).ids, 7] for text in batch]
        assert sizes.tolist() == list(map(len, expected))
        assert ids.tolist() == [one for found in expected for one in found]


@needs_tokenizers
def test_repeated_words_reach_the_library_once():
    import pyarrow as pa
    encoder, asked = TokenIds(os.path.join(FOLDER, "byte_bpe_50k.json")), []
    library = encoder._library

    class Counted:
        def encode_batch_fast(self, found, **options):
            asked.extend(found)
            return library.encode_batch_fast(found, **options)

    encoder._library = Counted()
    for _ in range(2):
        encoder.encode_all(pa.array(["one two one", "two\none two"]), 0)
    # A word counts apart where it begins a line.
    assert sorted("".join(asked).split()) == ["one", "one", "two", "two"]


@needs_tokenizers
def test_packing_places_every_token_once(docs, nothing, texts):
    name = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = packing.pack_pieces(packing.token_pieces(docs, name, 64), 64).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    encoder, found, windows = TokenIds(name), {}, {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.ids)
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert all(ids == encoder.encode(texts[k] or "") + packing.END_ID for k, ids in found.items())
    for places in windows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_pieces(packing.token_pieces(nothing, name)).count() == 0


def test_plans_stay_close_to_the_best():
    def best(items, rooms, most):
        if not items:
            return len(rooms)
        found = most
        for k in range(len(rooms)):
            if rooms[k] >= items[0]:
                found = min(found, best(items[1:], [*rooms[:k], rooms[k] - items[0], *rooms[k + 1:]], found))
        if len(rooms) + 1 < found:
            found = min(found, best(items[1:], [*rooms, 12 - items[0]], found))
        return found

    rng = random.Random(2)
    for _ in range(200):
        items = sorted((rng.randint(1, 12) for _ in range(7)), reverse=True)
        plan = packing.plan_windows({size: items.count(size) for size in items}, 12)
        used = [size for count, content in plan.patterns for size, each in content for _ in range(count * each)]
        assert sorted(used, reverse=True) == items
        assert plan.windows() <= best(items, [], 8) + 1


def test_contamination_equals_a_plain_search(spark, docs, nothing, texts):
    items = [(1, texts[4]), (2, "One"), (3, None), (None, "b"), (4, ""), (5, words(4, 20_000)[500:700])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [pattern.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")) for text in texts]
    for limit in (10_000, 60):
        rows = {row.doc_id: row for row in decontaminate.find_contamination(docs, benchmark, limit=limit).collect()}
        for k, found in enumerate(split):
            hit, names = set(), set()
            for item, text in items:
                own = pattern.findall((text or "").lower()) if item else []
                size = min(10, len(own))
                windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
                for at in range(len(found) - size + 1 if windows else 0):
                    if tuple(found[at:at + size]) in windows:
                        hit.update(range(at, at + size))
                        names.add(str(item))
            row = rows[k]
            assert (row.n_words, row.n_hit, row["items"]) == (len(found), len(hit), sorted(names))
            assert sum(span.end - span.start for span in row.spans) == len(hit)
    assert decontaminate.find_contamination(nothing, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontaminate.cut_spans(b"Keep this. Not that!", [(2, 4)]) == "Keep this. !"


def test_rules_reject_few_good_documents(spark, docs, nothing):
    assert rules.measure_text("a b c a b c\na b c\n\nÉ# x".encode()) == (11, 12, 1, 0, 9, 0, 0)
    # 0 of 298 rejections is the first proof of a share under 1 % at 5 % error.
    assert (rules.most_rejected(298, 0.01, 0.05), rules.most_rejected(299, 0.01, 0.05)) == (-1, 0)
    good = [(k, words(k, 60), "en") for k in range(3000)]
    poor = [(k, words(k, 60).replace(" ", "# ").upper(), "en") for k in range(3000, 3020)]
    frame = spark.createDataFrame(good + poor, "doc_id long, text string, lang string")
    rows = rules.judge(frame, frame.where("doc_id < 2500").select("doc_id")).collect()
    assert all(row.kept == (row.doc_id < 3000) for row in rows)
    assert rules.judge(nothing, nothing, "source").count() == 0
    assert rules.judge(docs, nothing, "source").count() == docs.count()


def test_rules_of_strata_with_few_labels(spark, caplog):
    good = [(k, words(k, 60), "en" if k < 700 else "de" if k < 1100 else "fr") for k in range(1500)]
    poor = [(k, words(k, 60).replace(" ", "!! "), ("en", "de", "fr")[k % 3]) for k in range(1500, 1530)]
    other = [(1530, words(1530, 60), "unlabelled")]
    frame = spark.createDataFrame(good + poor + other, "doc_id long, text string, lang string")
    rows = rules.judge(frame, frame.where("doc_id < 1500").select("doc_id")).collect()
    assert all(row.kept == (not 1500 <= row.doc_id < 1530) for row in rows)
    assert [record.args for record in caplog.records if record.name == rules.__name__] == [("unlabelled",)]


def test_passages_stay_where_they_occur_first(docs, nothing, texts):
    rows = {row.doc_id: row for row in passages.remove_repeated_passages(docs).collect()}
    assert [rows[k].text for k in (4, 5, 6, 7)] == [texts[4], "", words(2, 30), words(3, 20)]
    assert all(rows[k].text == text for k, text in enumerate(texts) if k not in (5, 6, 7))
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_passages_of_short_lines(spark):
    passage = "\n".join(words(k, 9) for k in range(50, 58))
    rows = [(k, f"{words(k, 12)}\n{passage}\n{words(100 + k, 12)}") for k in range(3)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [row.removed_lines for row in found.orderBy("doc_id").collect()] == [0, 8, 8]


def test_passages_with_blank_lines(spark):
    rng, blocks = random.Random(4), [words(k, 30) for k in range(200, 212)]
    rows = [(k, ("\n" * rng.randrange(3)) + "".join(block + "\n" * rng.randrange(1, 4) for block in blocks)) for k in range(4)]
    rows.append((4, f"{words(300, 9)}\n\n{rows[0][1]}\n\n{words(301, 9)}"))
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, gone int, _at int")
    found = [tuple(row) for row in passages.remove_repeated_passages(frame).orderBy("doc_id").collect()]
    assert found[0] == (*rows[0], 1, 2, 0)
    assert found[1:4] == [(k, "", 1, 2, 12) for k in (1, 2, 3)]
    assert found[4][1].split() == f"{words(300, 9)} {words(301, 9)}".split()


def test_contamination_of_repeated_rows(spark):
    rows = [(1, words(1, 20)), (1, words(1, 20)), (None, words(2, 20)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, words(1, 12))], "item_id long, text string")
    for limit in (1000, 2):
        found = decontaminate.find_contamination(docs, benchmark, limit=limit).collect()
        assert sorted((row.doc_id or 0, row.n_hit) for row in found) == [(0, 0), (1, 12), (1, 12), (3, 0)]


def test_grades_of_held_out_documents(spark, docs, nothing):
    def text(k: int) -> str:
        return words(k, 80) + (" zzzmean" if k % 3 == 0 else " YELL!! " * 30 if k % 3 == 1 else "")

    frame = spark.createDataFrame([(k, text(k)) for k in range(900)], "doc_id long, text string")
    ratings = frame.selectExpr("doc_id", "cast(doc_id % 3 as int) grade")
    model = ordinal.fit_on(frame, ratings.where("doc_id < 600"), 3)
    found = ordinal.grade_documents(frame.where("doc_id >= 600"), model, 2).collect()
    right = [(row.tail_probability >= 0.5) == (row.doc_id % 3 == 2) for row in found]
    assert sum(right) >= 0.97 * len(right)
    assert ordinal.grade_documents(docs.withColumn("_text", docs.text), model, 2).count() == docs.count()
    # All of a line without spaces counts.
    assert len(ordinal.features(("ab" * 30 + "xyz").encode())) > len(ordinal.features(("ab" * 30).encode()))
    untrained = ordinal.fit_on(nothing, ratings, 3)
    assert ordinal.grade_documents(docs, untrained, 2).where("tail_probability < 0.5").isEmpty()


def test_personal_data_spans(spark, docs, nothing):
    # Invented addresses and numbers; the card number is a well-known test number.
    text = "Mail x.y@example.com or call +1 (555) 010-2030, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111."
    found = [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in personal_data.certain_spans(text)]
    assert found == [("email", "x.y@example.com"), ("phone", "+1 (555) 010-2030"), ("ip", "10.0.0.25"),
                     ("card", "4111 1111 1111 1111")]
    many = [(k, f"{text} call 555 010 {2000 + 7 * k}" if k % 2 else words(k, 9)) for k in range(60)]
    frame = spark.createDataFrame(many, "doc_id long, text string")
    sizes = {row.doc_id: len(row.spans) for row in personal_data.find_personal_data(frame).collect()}
    assert all((size == 0) if k % 2 == 0 else size >= 4 for k, size in sizes.items())
    # Invented access keys among numbers and words that are none.
    keys = [(k, f"{words(k, 9)} token = \"{random.Random(k).getrandbits(160):040x}\" {words(k, 5)}" if k % 3 == 0
             else f"{words(k, 20)} page 12 {text}") for k in range(300)]
    found = personal_data.find_personal_data(spark.createDataFrame(keys, "doc_id long, text string")).collect()
    marked = [row.doc_id for row in found if any(personal_data.KINDS[span.kind] == "key" for span in row.spans)]
    assert sorted(marked) == list(range(0, 300, 3))
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(nothing).count() == 0


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Invented addresses and numbers; the card number is a well-known test number.
    email, ip, card, phone = "x@example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-2030"
    rows = [(0, None), (1, f"{email}, {email}, {email}"), (2, f"{ip}, {ip}; {phone}"),
            (3, f"{card}; {card}; {card}; {email}"), (4, f"{phone}; {ip}; {phone}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data_spans(spark, scratch).orderBy("doc_id").collect()
    assert [(row.n_email, row.n_ip, row.n_card, row.n_phone) for row in found] == [
        (0, 0, 0, 0), (3, 0, 0, 0), (0, 2, 0, 1), (1, 0, 3, 0), (0, 1, 0, 2)]


def test_conversations_follow_quotes(spark):
    # Made-up mail: b answers a, c answers b with the older quote nested, d quotes nobody.
    mail = [("m", "a", 1, "Where is\nthe key?"), ("m", "b", 2, "In the box.\n\nA wrote:\n> Where  is\n> the key?"),
            ("m", "c", 3, "> In the box.\n>> Where is\nThanks!"), ("m", "d", 4, "> unknown\nHello"),
            ("m", "e", 5, None), ("m", None, 6, "no id"), ("n", "f", 7, "> the key?\nother box")]
    frame = spark.createDataFrame(mail, "mailbox string, message_id string, sent long, text string")
    rows = [tuple(row) for row in quotes.build_conversations(frame).collect()]
    assert rows == [("a", 0, "a", None, "Where is\nthe key?"), ("a", 1, "b", "a", "In the box."),
                    ("a", 2, "c", "b", "Thanks!"), ("d", 0, "d", None, "Hello"), ("e", 0, "e", None, None),
                    ("f", 0, "f", None, "other box")]
    assert quotes.build_conversations(frame.limit(0)).count() == 0


def test_whole_passages_name_their_message(spark):
    # Made-up notices that share most lines: the reply quotes the second one whole.
    notice = "Dear all,\nthe service stops at {}.\nWe are sorry.\nYour team"
    quote = "\n".join(f"> {line}" for line in notice.format("nine").split("\n"))
    mail = [("m", "a", 1, notice.format("eight")), ("m", "b", 2, notice.format("nine")), ("m", "c", 2, "We are sorry."),
            ("m", "d", 3, f"Thank you.\nTeam wrote:\n{quote}"), ("m", "e", 3, "> Dear all,\n> We are sorry.\nWhy?"),
            ("m", "f", 4, f"Me too.\nD wrote:\n> Thank you.\n> Team wrote:\n{quote.replace('> ', '>> ')}")]
    frame = spark.createDataFrame(mail, "mailbox string, message_id string, sent long, text string")
    parents = {row.message_id: row.parent_id for row in quotes.build_conversations(frame).collect()}
    assert parents == {"a": None, "b": None, "c": None, "d": "b", "e": "a", "f": "d"}


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 16, 60, 64):
        sizes = rng.integers(0, 600, 5)
        ids = rng.integers(0, 2 ** 63, sizes.sum(), dtype=np.uint64) * np.uint64(2) >> np.uint64(64 - bits)
        ids[::97] = 0
        packed, opens, blocks = simple8b.encode(ids, sizes)
        assert (simple8b.decode(packed) == ids).all() and len(opens) == blocks.sum()


@needs_tokenizers
def test_token_files_hold_the_ids(spark, docs, nothing, texts, scratch):
    name = os.path.join(FOLDER, "byte_bpe_50k.json")
    encoder, start = TokenIds(name), 0
    simple8b.write_tokens(docs.repartition(3), name, f"{scratch}/tokens")
    for row in simple8b.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        ids = encoder.encode(texts[row.doc_id] or "") + b"\0\0\0\0"
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens
    simple8b.write_tokens(nothing, name, f"{scratch}/none")
    assert simple8b.read_tokens(spark, f"{scratch}/none").count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, nothing):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = words(group, 120).split()
        for _ in range(40 if group == 0 else 4):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = words(rng.random(), 1)
            texts.append(" ".join(copy))
    texts += ["", "two words", "Two  words", texts[0]]
    sets = [set(zip(*[text.lower().split()[k:] for k in range(5)], strict=False)) or
            ({text.lower().replace("  ", " ")} if text else set()) for text in texts]
    up = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                old, new = max(up[a], up[b]), min(up[a], up[b])
                up = [new if k == old else k for k in up]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(frame).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == list(zip(map(len, sets), up, strict=True))
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == docs.count()


def variants(count: int, changes: int) -> list[str]:
    """A text of 200 words and copies of it with a few words changed in each."""
    rng, base = random.Random(7), words(7, 200).split()
    texts = [base]
    for k in range(count):
        copy = list(base)
        for at in rng.sample(range(200), changes):
            copy[at] = f"new{k}x{at}"
        texts.append(copy)
    return [" ".join(text) for text in texts]


def test_variants_stay_with_their_original(spark):
    texts = variants(3000, 5)
    # The original is similar to each variant; few variants are similar to each other.
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(frame)
    assert groups.where("component_id != 0").count() == 0


def test_few_similar_pairs_among_many_close_ones(spark):
    texts = variants(241, 4)[1:]
    sets = [set(zip(*[text.split()[k:] for k in range(5)], strict=False)) for text in texts]
    up = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if up[a] != up[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                old, new = max(up[a], up[b]), min(up[a], up[b])
                up = [new if k == old else k for k in up]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(frame).orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == up


@needs_tokenizers
def test_pipeline_runs_from_end_to_end(spark, small_dir):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, small_dir)
    assert not packed.isEmpty() and packed.where("offset + length > 2048").isEmpty()
