"""Decontamination, surrogates, repeated passages and packing on small documents."""

import ipaddress
import random
import re

import numpy as np
from tokenizers import Tokenizer

from tablelearn.llm import packing
from tablelearn.llm.decontamination import leaked_passages
from tablelearn.llm.personal_data import redrawn_values, surrogate_value, with_surrogates
from tablelearn.llm.repeated_passages import without_repeats


def words(seed, count):
    rng = random.Random(seed)
    return [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(count)]


def bag_similarity(first, second):
    bags = [{}, {}]
    for own, bag in zip((first, second), bags):
        for k in range(len(own) - 4):
            bag[tuple(own[k:k + 5])] = bag.get(tuple(own[k:k + 5]), 0) + 1
    keys = bags[0].keys() | bags[1].keys()
    low = sum(min(bags[0].get(k, 0), bags[1].get(k, 0)) for k in keys)
    return low / max(1, sum(max(bags[0].get(k, 0), bags[1].get(k, 0)) for k in keys))


def test_leaks_equal_brute_force_over_all_windows(spark, documents, odd_rows):
    items = {k: words(k, length) for k, length in enumerate([30, 45, 14, 5, 3, 60])}
    items[6] = ["again", "and"] * 12
    rows = list(odd_rows)
    for k, item in items.items():
        rows.append((100 + k, " ".join(words(50 + k, 40) + item + words(70 + k, 9))))
        edited = list(item)
        edited[-1] = "other"
        rows.append((200 + k, " ".join(edited).upper() + "."))
        rows.append((300 + k, " ".join(words(90 + k, 60))))
        rows.append((400 + k, ", ".join(item[:len(item) // 2])))
    benchmark = spark.createDataFrame(
        [(k, " ".join(item)) for k, item in items.items()] + [(9, None), (10, "")],
        "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity
           for r in leaked_passages(documents(rows), benchmark).collect()}

    want = {}
    for doc_id, text in rows[len(odd_rows):]:
        own = text.lower().replace(",", "").replace(".", "").split()
        for k, item in items.items():
            if len(item) >= 5:
                best = max(bag_similarity(own[at:at + len(item)], item)
                           for at in range(max(1, len(own) - len(item) + 1)))
                if best >= 0.8:
                    want[doc_id, k] = best
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) < 1e-9 for key in want)


def test_no_edited_passage_is_lost(spark, documents):
    items = {k: words(k, 60) for k in range(40)}
    rows = []
    for k, item in items.items():
        for at in range(6, 54, 6):  # One changed word takes five of 56 shingles: 51 / 61.
            rows.append((100 * k + at, " ".join(item[:at] + ["other"] + item[at + 1:])))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(documents(rows), benchmark).collect()}
    assert got == {(doc_id, doc_id // 100) for doc_id, _ in rows}


def test_leaks_without_documents_or_items(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert leaked_passages(documents([(1, "some text")]), benchmark).collect() == []
    assert leaked_passages(documents([]), benchmark).collect() == []


def test_surrogates_keep_people_apart_and_together(documents, odd_rows):
    # Names, addresses and numbers are made up for this test.
    rows = [*odd_rows, (10, "Mrs. Anna Berg, +1 (456) 555-2186, a@b.co"),
            (11, "Anna Berg: 456-555-2186 or A@B.CO, c@b.co. Dr Berg, Карл. Г-жа Ольга Петрова"),
            (12, "Card 4785380592391139 from 152.143.123.131.")]
    source = documents(rows)
    result = with_surrogates(source, "key")
    assert result.dtypes == source.dtypes
    got = [(r.doc_id, r.text) for r in result.collect()]
    assert sorted((row for row in got if row[0] not in (10, 11, 12)), key=str) == sorted(
        odd_rows, key=str)
    texts = dict(got)
    for private in ("Anna", "Berg", "2186", "b.co", "B.CO", "Петрова", "4785380592391139",
                    "152.143.123.131"):
        assert private not in texts[10] + texts[11] + texts[12]
    title, given, surname = texts[10].split(",")[0].split()
    assert title == "Mrs." and f"{given} {surname}" in texts[11] and f"Dr {surname}" in texts[11]
    mail = texts[10].split(", ")[-1]
    assert mail.upper() in texts[11] and texts[11].count("@") == 2
    assert texts[10].split(", ")[1].startswith("+1 (")
    digits = [int(d) for d in texts[12].split()[1]][::-1]
    assert len(digits) == 16 and digits[-1] == 4
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_only_valid_card_numbers_are_replaced(documents):
    # Both numbers are made up for this test.
    text = "Order 4785380592391138 was paid with 2223 0000 4840 0011."
    new = with_surrogates(documents([(1, text)]), "key").first().text
    assert new.startswith("Order 4785380592391138 was paid with 2223 ")
    assert "0000 4840 0011" not in new and len(new) == len(text)


def test_names_found_once_are_replaced_throughout_their_text(documents):
    # All names are made up for this test.
    texts = [
        "Mr Lopez called. Lopez said so, and LOPEZ's brother too.",
        "We met Maria Smith-Jones. Later Maria left; Smith-Jones stayed, Smith went.",
        "Please ask MARIA LOPEZ today. Dr O'Brien knows, O'Brien always does.",
        "My name is Priya Sharma. Sharma is my surname, Priya my given name.",
        "MARIA WAS HERE AND WAS GONE", "Lopez stands alone here."]
    new = {r.doc_id: r.text
           for r in with_surrogates(documents(list(enumerate(texts))), "key").collect()}
    surname = new[0].split()[1].rstrip(".")
    assert surname != "Lopez"
    assert new[0] == f"Mr {surname} called. {surname} said so, and {surname.upper()}'s brother too."
    given, double = new[1][len("We met "):].split(".")[0].split()
    assert not {"Maria", "Smith-Jones"} & {given, double}
    assert new[1] == f"We met {given} {double}. Later {given} left; {double} stayed, Smith went."
    assert new[2].startswith(f"Please ask {given.upper()} {surname.upper()} today. Dr ")
    assert "Brien" not in new[2] and new[2].count(new[2].split("Dr ")[1].split()[0]) == 2
    assert "Priya" not in new[3] and "Sharma" not in new[3]
    assert (new[4], new[5]) == (texts[4], texts[5])


def test_account_security_and_network_numbers(documents):
    # All numbers are made up for this test; the second account has wrong check digits.
    text = ("Pay DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not DE88 3704 0044 0532 0130 00. "
            "SSN 123-45-6789 from 2001:db8::ff00:42:8329 at 12:30:45, std::abs, 000-12-3456.")
    new = with_surrogates(documents([(1, text)]), "key").first().text
    layout = re.fullmatch(
        r"Pay (DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d) or (GB\d\d[A-Z]{4}\d{14}), not "
        r"DE88 3704 0044 0532 0130 00\. SSN (\d{3}-\d\d-\d{4}) from (\S+) at 12:30:45, std::abs, "
        r"000-12-3456\.", new)
    assert layout and not any(old in text for old in layout.groups())
    for account in layout.groups()[:2]:
        signs = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1
    assert ipaddress.ip_address(layout[4]).version == 6


def test_clashing_surrogates_are_drawn_again(spark):
    from pyspark.sql import functions as F

    values = spark.createDataFrame(
        [("given f", f"Name{k}") for k in range(60)] + [("email", f"{c}@b.co") for c in "abcdefghij"],
        "kind string, value string")
    redrawn = redrawn_values(values, "key")
    final = values.join(redrawn, ["kind", "value"], "left").fillna(0, ["draw"]).select(
        surrogate_value("key", F.col("kind"), F.col("value"), F.col("draw")).alias("new"), "value")
    rows = final.collect()
    assert redrawn.count() > 0
    assert len({r.new for r in rows}) == 70 and not {r.new for r in rows} & {r.value for r in rows}


def test_repeated_passages_are_cut_once(documents, odd_rows):
    passage = " ".join(" ".join(words(k, 9)).capitalize() + "." for k in range(5))
    rows = [*odd_rows, (20, f"Start here. {passage} The end."), (21, f"Before that {passage} After it."),
            (22, f"{passage.upper()}\nNew line."), (23, "Start here. The end."),
            (24, f"{passage}\n{passage}")]
    got = {(r.doc_id, r.text): r.removed for r in without_repeats(documents(rows)).collect()}
    texts = {key[0]: key[1] for key in got}
    assert texts[20] == rows[len(odd_rows)][1] and texts[23] == "Start here. The end."
    assert texts[22] == "New line." and texts[24] == ""
    first = passage.index(". ") + 2
    assert texts[21] == f"Before that {passage[:first]}After it."
    source = dict(rows)
    for (doc_id, text), removed in got.items():
        if removed:
            rest = source[doc_id]
            for cut in reversed(removed):
                assert cut.first_doc_id == 20 or doc_id == 24
                rest = rest[:cut.start] + rest[cut.start + cut.length:]
            assert rest == text
    for doc_id, text in odd_rows:
        assert texts.get(doc_id) == text


def test_blank_lines_do_not_part_a_repeated_passage(documents):
    passage = "\n\n* * *\n".join(" ".join(words(k, 9)) for k in range(5))
    rows = [(1, f"First start.\n{passage}\nOne end."), (2, f"Second start.\n{passage}\nOther end.")]
    got = {r.doc_id: r.text for r in without_repeats(documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: "Second start.\nOther end."}


def test_packing_round_trip(documents, odd_rows):
    rng = random.Random(4)
    rows = [(k, text) for k, text in odd_rows if k not in (None, 5)]
    rows += [(100 + k, " ".join(words(k, rng.choice([3, 50, 400, 900])))) for k in range(60)]
    rows += [(201, "ANKARA BÜYÜKŞEHİR BELEDİYESİ, HABERİ.")]
    letters = "abİIıŉßǅΣς漢かกé́Ⅷﬁ½ _.,!#\u0307\u200d"
    rows += [(300 + k, "".join(rng.choices(letters, k=80))) for k in range(40)]
    rows += [(200, "It's THE end, isn't it?! ... ¿É́? x1y22 <|endoftext|>\x1cz ñ")]
    definition = packing.tokenizer_definition()
    source = documents(rows)
    pieces = packing.packed(packing.token_pieces(source, definition)).collect()

    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in rows:
        own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [2048 * k for k in range(len(own))]
        assert all(r.length == 2048 for r in own[:-1])
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    # No two pieces of over half a sequence fit together.
    large = sum(r.length > 1024 for r in pieces)
    assert len(filled) <= max(large, -(-sum(filled.values()) // 2048)) + 1

    joined = packing.sequences(packing.packed(packing.token_pieces(source, definition))).collect()
    assert sorted(len(r.ids) // 4 for r in joined) == sorted(filled.values())


def test_packing_of_empty_table(documents):
    pieces = packing.token_pieces(documents([]), packing.tokenizer_definition())
    assert packing.packed(pieces).collect() == []


def test_fullest_combination_equals_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        lengths = [rng.randrange(1, 30) for _ in range(8)]
        room = rng.randrange(1, 60)
        counts = {x: lengths.count(x) for x in lengths}
        best = max(total for mask in range(256)
                   if (total := sum(x for k, x in enumerate(lengths) if mask >> k & 1)) <= room)
        chosen = packing.fullest(room, counts)
        assert sum(x * n for x, n in chosen.items()) == best
        assert all(n <= counts[x] for x, n in chosen.items())
