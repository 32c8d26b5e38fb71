"""Language, duplicates, benchmark passages, rules and personal data, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import contamination, language, near_duplicates, pseudonyms, quality_rules

# Columns whose names the operators might use themselves.
EXTRA = ["word", "words", "at", "n", "node", "key", "links", "item_id", "kind", "row", "h", "pii", "contamination", "n_words", "failures"]


def made_up(seed: int, n: int, vocabulary: int = 400) -> str:
    r = random.Random(seed)
    return " ".join("w%d" % r.randrange(vocabulary) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and non-Latin texts."""
    return [None, "", " \n\t ", "x" * 50_000, made_up(1, 30_000), made_up(2, 60), made_up(2, 60), "ΑΣ ΑΣ. é 日本語 🎉", "a", "\x00\x1c"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i else None, t) for i, t in enumerate(odd_texts())] + [(5, odd_texts()[5])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in EXTRA})


def test_odd_rows_keep_their_columns(spark, odd):
    items = spark.createDataFrame([(1, None), (None, made_up(2, 20)), (2, ""), (3, made_up(2, 20)), (3, made_up(2, 20))], "item_id long, text string")
    samples = {"a": b"w1 w2 w3 w4 " * 50, "b": b"und der die das " * 50}
    for empty in (False, True):
        docs = odd.limit(0) if empty else odd
        assert language.identify_languages(docs, samples).count() == docs.count()
        for kept in (language.keep_identified(docs, samples), near_duplicates.drop_near_duplicates(docs),
                     contamination.drop_contaminated(docs, items), contamination.drop_contaminated(docs, items.limit(0))):
            assert kept.columns == docs.columns
            assert kept.count() <= docs.count()
        assert near_duplicates.near_duplicate_classes(docs).count() == docs.count()
        assert contamination.mark_contamination(docs, items).count() == docs.count()
        assert quality_rules.ledger(docs).count() == docs.count()
        assert pseudonyms.pseudonymise(docs, "k", "replaced").drop("replaced").exceptAll(docs).count() == 0


def test_languages_are_told_apart_and_close_ones_rejected(spark):
    samples = {"en": b"the and of with that house street " * 40, "de": b"und der die mit dass haus strasse " * 40}
    rows = [(1, "The house and the street, with that."), (2, "DER HAUS UND DIE STRASSE"), (3, "123 ..."), (4, None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), samples).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert [found[i].rejected for i in (1, 2, 3, 4)] == [False, False, True, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.Classifier({})("text") == ("und", 0.0, 0.0)


def test_copies_do_not_shrink_a_language_sample(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    different = spark.range(500).select(F.lit("a").alias("lang"), F.udf(lambda i: f"text {letters(i)} end")("id").alias("text"))
    copies = spark.range(100_000).select(F.lit("a").alias("lang"), F.lit("the same text again").alias("text"))
    sample = language.language_samples(different.unionByName(copies))["a"]
    assert sample.count(b" end") >= 399


def test_links_equal_brute_force(spark):
    r, texts = random.Random(4), []
    for group in range(12):
        words = made_up(group, r.randrange(3, 120)).split()
        for _ in range(r.randrange(1, 12)):
            copy = words[:]
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = "new%d" % r.randrange(10 ** 6)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = [sum(near(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK_SHINGLES, 150):  # the small one cuts groups into blocks
        found = near_duplicates.near_duplicate_classes(docs, block_shingles=block, recall=0.99999).orderBy("doc_id").collect()
        assert [x.n_links for x in found] == links
    classes = {x.doc_id: x.class_id for x in found}
    assert all(classes[i] == classes[j] for i, a in enumerate(sets) for j, b in enumerate(sets) if near(a, b))
    kept = {x.doc_id for x in near_duplicates.drop_near_duplicates(docs, recall=0.99999).collect()}
    assert kept == set(classes.values())


def test_crowds_meet_under_long_prefixes_and_keep_their_links(spark, monkeypatch):
    r, base = random.Random(9), made_up(1, 400).split()
    texts = []
    for i in range(150):  # each one differs from the others in a word or two
        copy = base[:]
        copy[r.randrange(len(copy))] = f"own{i}"
        texts.append(" ".join(copy))
    texts += [made_up(50, 60), made_up(50, 60) + " one more", made_up(51, 60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    levels, matches = [], near_duplicates._matches

    def watched(worded, sketches, searching, *rest):
        levels.append(searching.where("searching").count())
        return matches(worded, sketches, searching, *rest)

    monkeypatch.setattr(near_duplicates, "_matches", watched)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert sum(x.n_links for x in found) > 0.99 * sum(links) and all(x.n_links <= n for x, n in zip(found, links))
    assert [x.class_id for x in found] == [0] * 150 + [150, 150, 152]
    assert levels[0] == len(set(texts)) and 3 <= levels[1] < 20  # the crowd has its links, the others look on


def test_contamination_equals_brute_force(spark):
    items = [(i, made_up(100 + i, n, 40)) for i, n in enumerate((1, 5, 13, 14, 40))] + [(9, "The ΑΣ, é"), (10, None)]
    docs = [(i, made_up(200 + i, 30, 40) + " " + (items[i % 6][1] or "").upper()[: 20 * i] + "-" + made_up(300 + i, 5, 40)) for i in range(40)] + [(99, None)]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    marked = contamination.mark_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for r in marked.collect():
        own, hit, names = words(r.text), set(), set()
        for name, text in items:
            w = words(text)
            size = min(13, len(w))
            for a in range(len(w) - size + 1 if w else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == w[a:a + size]:
                        hit |= set(range(b, b + size))
                        names.add(str(name))
        assert (r.contamination.n_words, r.contamination.n_hit, r.contamination.item_ids) == (len(own), len(hit), sorted(names))


def test_measurements_equal_brute_force(spark):
    texts = odd_texts() + ["a b c a b c d\n\na b\na b\n # & |", "a b a b a b", "x y", "one\n\n\none\n one"] + [made_up(i, 60, 6) for i in range(5)]
    got = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for r, text in zip(got, texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_ablation_counts_rows_dropped_by_one_rule(spark):
    bit = quality_rules.mask
    rows = [(0,), (bit(["symbols"]),), (bit(["symbols", "too_few_words"]),), (bit(["too_few_words"]),), (bit(["too_few_words"]),)]
    found = {r.rule: (r.n_failed, r.n_dropped_alone) for r in quality_rules.ablation(spark.createDataFrame(rows, "failures long")).collect()}
    assert found["symbols"] == (2, 1) and found["too_few_words"] == (3, 2) and found["repeated_lines"] == (0, 0)


def test_texts_of_one_word_over_and_over(spark):
    docs = spark.createDataFrame([(1, "ha " * 100_000), (2, "ha " * 12), (3, "ho ha " * 2_000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Ha " * 1_000), (8, "ha ho " * 500)], "item_id long, text string")
    found = {r.doc_id: tuple(r.contamination) for r in contamination.mark_contamination(docs, items).collect()}
    assert found == {1: (100_000, 100_000, ["7"]), 2: (12, 0, []), 3: (4_000, 4_000, ["8"])}


def test_addresses_and_numbers_of_any_length(spark):
    # Made-up addresses and numbers.
    texts = ["jo@" + "a." * 100_000 + "com end", "+123 4567 4567 4567 4567 4567", "x" * 100_000 + "@a", "token=" + "b" * 200_000]
    done = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert done[0].text.endswith("@pseudonym.invalid end") and done[0].pii == ["email"]
    assert (done[1].text, done[1].pii) == (texts[1], []) and done[2].text == texts[2] and done[3].pii == ["credential"]


def test_numbers_are_no_letters(spark):
    texts = ["½ ² Ⅷ 12", "é"]
    found = language.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"a": b"the and of " * 20}).orderBy("doc_id")
    assert [r.lang_pred for r in found.collect()] == ["und", "a"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up for the test.
    texts = ["4518929796244231 and 4518-9297-9624-4231 86.227.24.100", "again 4518929796244231.", "not a card: 4518929796244232, nor an address: 1.2.3.400",
             "+1 (205) 555-0613, 205-555-0613", "born 1987-05-12 or 12.05.1987, not 1987-13-45", "jo.doe@mail3.example.com, password=27ec36519098a", "123-45-6789", "+44 20 7946 0958"]
    done = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    card = re.match(r"\d{16}", done[0])[0]
    assert card != "4518929796244231" and luhn(card) and done[1] == f"again {card}."
    assert "-".join(card[i:i + 4] for i in range(0, 16, 4)) in done[0]
    assert done[2] == texts[2]
    phone = re.fullmatch(r"\+1 \((\d{3})\) (\d{3})-(\d{4}), (.*)", done[3])
    assert phone[4] == "-".join(phone.groups()[:3]) != "205-555-0613"
    date = re.fullmatch(r"born (\d{4})-(\d\d)-(\d\d) or (.*), not 1987-13-45", done[4])
    assert date[4] == f"{date[3]}.{date[2]}.{date[1]}" != "12.05.1987"
    assert "jo.doe" not in done[5] and "27ec36519098a" not in done[5] and re.search(r"^\w+@\S+, password=\w{13}$", done[5])
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", done[6]) and done[6] != texts[6]
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", done[7]) and done[7] != texts[7]


def test_pseudonyms_are_a_permutation(spark):
    dates = spark.range(73049).select(F.col("id").alias("doc_id"), F.date_add(F.lit("1900-03-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    done = pseudonyms.pseudonymise(dates, "k")
    assert done.select("text").distinct().count() == done.count() == 73049
