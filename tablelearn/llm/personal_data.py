"""Personal data replaced by surrogates.

Detected are e-mail addresses, payment card numbers, international bank account numbers, US social
security numbers, phone numbers, IP addresses, and names that follow a form of address or words such
as "my name is", or start with a common given name. A name found once is also replaced wherever one of
its parts stands alone in the same text. Each value is exchanged for a surrogate that only the key and
the value decide, so the same person keeps the same surrogate in every document, whatever its
formatting. A surrogate has the kind, layout and letter case of the original; given names keep gender
and script, surnames script, card numbers their first digit (four digits if it is a 2, as few such
ranges are cards), bank accounts their country, and both have valid check digits.

Surrogates are checked against each other and against all original values of the corpus. Values
that clash draw again until all are distinct. Since clashes are rare, only those values are looked
up when the texts are rewritten. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.stored import stored
from tablelearn.sources.tables import read_table

#: Common given names by script and gender.
GIVEN_NAMES = {
    "latin": {
        "f": ["Anna", "Carla", "Claire", "Elena", "Emma", "Eva", "Ingrid", "Julia", "Laura",
              "Lucia", "Maria", "Marta", "Nora", "Olivia", "Sarah", "Sofia"],
        "m": ["Carlos", "David", "Diego", "Felix", "Hugo", "James", "John", "Karl", "Louis",
              "Lukas", "Marco", "Martin", "Michael", "Pablo", "Peter", "Thomas"],
    },
    "cyrillic": {
        "f": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
        "m": ["Алексей", "Андрей", "Борис", "Дмитрий", "Иван", "Михаил", "Павел", "Сергей"],
    },
    "greek": {
        "f": ["Άννα", "Ελένη", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία"],
        "m": ["Ανδρέας", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος"],
    },
}
#: Syllables from which surnames of each script are built.
SYLLABLES = {
    "latin": ["ba", "del", "fen", "gor", "hal", "kin", "lo", "mar", "nel", "os", "pra", "rit",
              "sto", "tam", "vi", "wes"],
    "cyrillic": ["ба", "вер", "гор", "дан", "жи", "зор", "кал", "ле", "мир", "нов", "пол", "ра",
                 "сев", "тур", "хо", "чер"],
    "greek": ["βα", "γερ", "δη", "ζα", "θεο", "κα", "λι", "μαν", "νι", "πα", "ρο", "σα", "τσι",
              "φω", "χα", "ψα"],
}
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Г-жа", "Κυρία"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Κύριος"]
OTHER_TITLES = ["Dr", "Prof"]
#: Words that announce a full name.
INTRODUCTIONS = ["name is", "Name:", "signed by", "Signed:", "Regards,", "regards,", "Sincerely,"]

_GIVEN = [name for genders in GIVEN_NAMES.values() for names in genders.values() for name in names]
_NAMES = "|".join(_GIVEN)
_UPPER_NAMES = "|".join(name.upper() for name in _GIVEN)
_ALL_TITLES = FEMALE_TITLES + MALE_TITLES + OTHER_TITLES
_TITLES = "|".join(_ALL_TITLES + [title.upper() for title in _ALL_TITLES])
_INTRODUCTIONS = "|".join(INTRODUCTIONS)
#: One capitalised name, such as Berg, O'Brien, McDonald or Smith-Jones.
_CAPITALISED = (r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+"
                r"(?:-\p{Lu}\p{Ll}++)*+(?!\p{L})")
#: The same in capitals.
_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+(?!\p{L})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HOST = r"[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_ISSUER = r"(?:[3-6]\d{3}|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)"
#: The layout of a card number; only a valid check digit makes it one.
CARD = rf"(?<![\d+]){_ISSUER}(?:([ -]?)\d{{4}}\1\d{{4}}\1\d{{1,7}}|([ -]?)\d{{6}}\2\d{{5}})(?!\d)"
IP_ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)"
PHONE = (r"(?<![\w+(])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)"
         r"|\d{3}(?=[ .-]\d{3}[ .-]\d{4}))(?:[ .-]?\d{2,4}){2,4}(?!\d)")
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
#: The layout of an international bank account number; only valid check digits make it one.
BANK_ACCOUNT = (r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                r"(?![A-Za-z0-9])")
#: In full or with one run of zeros left out; without any digit it may be words.
IP_ADDRESS_6 = (r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])")
_NUMBER = (rf"(?:(?=[\d+(])(?:{CARD}|{IP_ADDRESS}|{SOCIAL_SECURITY}|{PHONE})"
           rf"|(?=[A-Z]{{2}}\d){BANK_ACCOUNT}|(?=[0-9A-Fa-f]{{1,4}}:){IP_ADDRESS_6})")
#: A form of address with one or two names, a common given name with a surname, or a full name that is
#: announced. Names in capitals count only where the text around them isn't in capitals too.
NAME = (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLES})\.? {_CAPITALISED}(?: {_CAPITALISED})?"
        rf"|(?:{_NAMES}) {_CAPITALISED}"
        rf"|(?<=(?:{_INTRODUCTIONS})\s{{1,2}}){_CAPITALISED} {_CAPITALISED}"
        rf"|(?<!\p{{Lu}}[ ,.!]{{1,2}})(?:(?:{_TITLES})\.? (?:{_CAPITALS} )?|(?:{_UPPER_NAMES}) )"
        rf"{_CAPITALS}(?!\W{{1,2}}\p{{Lu}}{{2}}))")
PERSONAL = rf"{_NUMBER}|{NAME}|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@{_HOST}"
#: Found in every text that holds a match of ``PERSONAL``, and faster to look for.
_TRACE = rf"{_NUMBER}|{NAME}|@(?<=[A-Za-z0-9._%+-]@){_HOST}"

#: From this draw on surrogates grow longer, so that distinct ones never run out.
LONGER_FROM = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _signs(text: Column) -> Column:
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def _remainder(account: Column) -> Column:
    """The remainder by 97 of the number in which letters stand for 10 to 35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda rest, sign: (
        rest * F.when(sign.rlike("[0-9]"), 10).otherwise(100)
        + F.conv(sign, 36, 10).cast("int")) % 97)


def _script(text: Column) -> Column:
    return F.when(text.rlike(r"\p{IsCyrillic}"), "cyrillic") \
        .when(text.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def _names(script: str, gender: str) -> Column:
    return F.array(*map(F.lit, GIVEN_NAMES[script][gender]))


def _kind(found: Column) -> Column:
    return (F.when(found.contains("@"), "email").when(found.rlike(rf"^{IP_ADDRESS}$"), "ip")
            .when(found.rlike(rf"^{IP_ADDRESS_6}$"), "ip 6")
            .when(found.rlike(rf"^{SOCIAL_SECURITY}$"), "social security")
            .when(found.rlike(rf"^{BANK_ACCOUNT}$"), F.when(
                _remainder(F.concat(F.substring(_signs(found), 5, 34),
                                    F.substring(found, 1, 4))) == 1, "bank account"))
            .when(found.rlike(rf"^(?:{CARD})$"), F.when(
                F.call_function("luhn_check", _digits(found)), "card")).when(found.rlike(r"\d"), "phone")
            .otherwise("name"))


def _plain(kind: Column, found: Column) -> Column:
    """The value without its formatting. Of a phone number the last ten digits count."""
    return (F.when(kind == "email", F.lower(found)).when(kind == "ip", found)
            .when(kind == "ip 6", F.lower(found)).when(kind == "bank account", _signs(found))
            .when(kind.isin("card", "social security"), _digits(found))
            .when(kind == "phone", F.substring(_digits(found), -10, 10))
            .otherwise(F.initcap(found)))


def _part(raw: Column, kind: Column) -> Column:
    return F.struct(raw.alias("raw"), kind.alias("kind"), _plain(kind, raw).alias("value"))


def _name_parts(found: Column) -> Column:
    """Form of address, given name and surname; a single name after a form of address is a
    surname. The gender is that of the list which holds the given name, or of the address."""
    def split(words: Column) -> Column:
        female = [name for genders in GIVEN_NAMES.values() for name in genders["f"]]
        male = [name for genders in GIVEN_NAMES.values() for name in genders["m"]]
        given = words[F.size(words) - 2]
        name = F.initcap(given)
        is_female = name.isin(female) | (~name.isin(male) & found.rlike(
            rf"^(?iu:{'|'.join(FEMALE_TITLES)})\b"))
        surname = _part(words[F.size(words) - 1], F.lit("surname"))
        title = _part(F.concat(F.regexp_extract(found, rf"^(?:{_TITLES})\.? ", 0)),
                      F.lit(None).cast("string"))
        return F.when(F.size(words) > 1, F.array(
            title, _part(given, F.when(is_female, "given f").otherwise("given m")),
            _part(F.lit(" "), F.lit(None).cast("string")), surname)) \
            .otherwise(F.array(title, surname))

    return _let(F.split(F.regexp_replace(found, rf"^(?:{_TITLES})\.? ", ""), " "), split)


def _pieces(text: Column, pattern: Column, parts_of: Callable[[Column], Column]) -> Column:
    """The text between the matches of ``pattern`` as parts without a kind, and the parts that
    ``parts_of`` makes of each match, in order."""
    plain = F.lit(None).cast("string")
    return _let(
        F.struct(F.regexp_extract_all(text, pattern, 0).alias("found"),
                 F.split(text, pattern, -1).alias("gaps")),
        lambda own: F.concat(
            F.flatten(F.transform(own["found"], lambda found, at: F.concat(
                F.array(_part(own["gaps"][at], plain)), parts_of(found)))),
            F.array(_part(F.element_at(own["gaps"], -1), plain))))


def _with_mentions(parts: Column) -> Column:
    """``parts`` with the names among them also marked where they stand alone."""
    def marked(names: Column) -> Column:
        # In falling order a double name comes before its first half.
        forms = F.reverse(F.array_sort(F.array_distinct(F.flatten(F.transform(
            names, lambda name: F.array(name["raw"], F.upper(name["raw"]), name["value"]))))))
        alone = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))

        def mention(found: Column) -> Column:
            same = F.filter(names, lambda name: name["value"] == F.initcap(found))
            return F.array(_part(found, same[0]["kind"]))

        return F.when(F.size(names) == 0, parts).otherwise(_let(alone, lambda pattern: F.flatten(
            F.transform(parts, lambda part: F.when(part["kind"].isNotNull(), F.array(part))
                        .otherwise(_pieces(part["raw"], pattern, mention))))))

    return _let(F.array_distinct(F.filter(
        parts, lambda part: part["kind"].isin("surname", "given f", "given m"))), marked)


def text_parts(text: Column) -> Column:
    """The text in pieces, as structs ``raw``, ``kind`` and ``value``; the last two are null for
    what isn't personal. The ``raw`` pieces make up the whole text."""
    def parts(found: Column) -> Column:
        return _let(_kind(found), lambda kind: F.when(kind == "name", _name_parts(found))
                    .otherwise(F.array(_part(found, kind))))

    return _let(_pieces(text, F.lit(PERSONAL), parts), _with_mentions)


def surrogate_value(key: str, kind: Column, value: Column, draw: Column) -> Column:
    """The unformatted surrogate of an unformatted value, for the given number of the draw."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, draw.cast("string")), 256)

    def pick(choices: Column, seed: Column, at: int) -> Column:
        number = F.conv(F.substring(seed, at, 7), 16, 10).cast("int")
        return choices[number % F.size(choices)]

    def by_script(make: Callable[[str], Column]) -> Column:
        return _let(_script(value), lambda script: F.when(script == "cyrillic", make("cyrillic"))
                    .when(script == "greek", make("greek")).otherwise(make("latin")))

    def built(seed: Column) -> Column:
        digits = F.translate(seed, "abcdef", "427153")
        letters = F.translate(seed, "0123456789abcdef", "bcdfghklmnprstvz")
        more = F.greatest(draw - (LONGER_FROM - 1), F.lit(0))

        def shaped(text: Column) -> Column:
            return F.array_join(F.transform(F.split(text, ""), lambda char, at: F.when(
                char.rlike("[0-9]"), F.substring(digits, at % 60 + 1, F.lit(1))).when(
                char.rlike("[a-z]"), F.substring(letters, at % 60 + 1, F.lit(1)))
                .otherwise(char)), "")

        domain = F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256)
        email = F.concat(shaped(F.substring_index(value, "@", 1)),
                         F.substring(letters, F.lit(30), more), F.lit("@"), F.substring(
                             F.translate(domain, "0123456789", "ghijklmnop"), 1, 6),
                         F.lit(".example.com"))
        octets = [F.conv(F.substring(seed, 1 + 4 * k, 4), 16, 10).cast("int") for k in range(4)]
        private = F.regexp_extract(value, r"^(10|127|192\.168|172\.\d+)\.", 1)
        address = F.when(private == "", F.concat_ws(
            ".", octets[0] % 110 + 11, *[octet % 254 + 1 for octet in octets[1:]])).otherwise(
            F.concat_ws(".", F.concat(private), F.array_join(F.slice(F.array(
                *[(octet % 254 + 1).cast("string") for octet in octets[1:]]), F.lit(1),
                4 - F.size(F.split(private, r"\."))), ".")))
        issuer = F.when(value.startswith("2"), 4).otherwise(1)
        body = F.concat(F.substring(value, F.lit(1), issuer),
                        F.substring(digits, F.lit(1), F.length(value) - 1 - issuer))
        card = F.concat(body, F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda digit: digit.cast("string")),
            lambda digit: F.call_function("luhn_check", F.concat(body, digit)))[0])
        phone = F.when(F.length(value) == 10, F.concat(
            F.translate(F.substring(digits, 1, 1), "01", "68"), F.substring(digits, 2, 9))) \
            .otherwise(F.substring(digits, F.lit(1), F.length(value)))

        groups = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda at: F.substring(
            seed, at * 4 + 1, F.lit(4))), ":")
        # No part of a social security number consists of zeros, and none starts with 666 or a 9.
        security = F.concat(F.translate(F.substring(digits, 1, 1), "069", "123"),
                            F.substring(digits, 2, 3), F.translate(F.substring(digits, 5, 1), "0", "5"),
                            F.substring(digits, 6, 3), F.translate(F.substring(digits, 9, 1), "0", "5"))
        country = F.substring(value, 1, 2)
        account = _let(F.upper(shaped(F.lower(F.substring(value, 5, 34)))), lambda own: F.concat(
            country, F.lpad((98 - _remainder(F.concat(own, country, F.lit("00")))).cast("string"),
                            2, "0"), own))

        def given(gender: str) -> Column:
            return by_script(lambda script: F.concat_ws(
                "-", pick(_names(script, gender), seed, 1),
                F.when(draw >= LONGER_FROM, pick(_names(script, gender), seed, 9)),
                F.when(draw >= 2 * LONGER_FROM, pick(_names(script, gender), seed, 17))))

        def surname(script: str) -> Column:
            parts = F.array(*map(F.lit, SYLLABLES[script]))
            return F.initcap(F.concat(*[pick(parts, seed, 1 + 7 * k) for k in range(5)],
                                      F.when(draw >= LONGER_FROM, pick(parts, seed, 36))
                                      .otherwise("")))

        return (F.when(kind == "email", email).when(kind == "ip", address)
                .when(kind == "ip 6", F.concat(F.lit("2001:db8:"), groups))
                .when(kind == "bank account", account).when(kind == "social security", security)
                .when(kind == "card", card).when(kind == "phone", phone)
                .when(kind == "given f", given("f")).when(kind == "given m", given("m"))
                .otherwise(by_script(surname)))

    return _let(seed, built)


def _dressed(kind: Column, found: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of the match: its signs take the places of the old ones, counted
    from the end; a phone number's further digits, its country code, stay."""
    def place(char: Column, at: Column) -> Column:
        left = F.length(_signs(F.substring(found, at + 1, F.length(found))))
        return F.when(char.rlike("[A-Za-z0-9]") & (left <= F.length(surrogate)),
                      F.substring(surrogate, F.length(surrogate) - left + 1, F.lit(1))) \
            .otherwise(char)

    return (F.when(kind.isin("card", "phone", "social security", "bank account"),
                   F.array_join(F.transform(F.split(found, ""), place), ""))
            .when(~kind.isin("ip", "ip 6") & (found == F.upper(found)), F.upper(surrogate))
            .otherwise(surrogate))


def redrawn_values(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``draw`` of the distinct ``values`` whose first surrogate clashes.

    A surrogate clashes if it is an original value of its kind or if another value holds it; the
    one with fewer draws, then the smaller one, keeps it. Losers draw again until none is left.
    """
    drawn = values.select("kind", "value", F.lit(0).alias("draw"))
    originals = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        tried = stored(drawn.withColumn("surrogate", surrogate_value(
            key, F.col("kind"), F.col("value"), F.col("draw"))), "surrogates")
        holders = tried.groupBy("kind", "surrogate").agg(
            F.min(F.struct("draw", "value")).alias("holder"), F.count("*").alias("claims"))
        clashes = stored(
            holders.join(originals, ["kind", "surrogate"], "left")
            .where("claims > 1 OR real").select("kind", "surrogate", "holder", "real"), "clashes")
        if clashes.isEmpty():
            return tried.where("draw > 0").select("kind", "value", "draw")
        lost = F.col("real").isNotNull() | (
            F.col("holder").isNotNull() & (F.col("holder.value") != F.col("value")))
        drawn = tried.join(clashes, ["kind", "surrogate"], "left").select(
            "kind", "value", (F.col("draw") + lost.cast("int")).alias("draw"))


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; all other columns stay.

    Texts without personal data, empty and missing ones come back unchanged.
    """
    occurrences = stored(
        documents.select("text").where(F.col("text").rlike(_TRACE))
        .select(F.xxhash64("text").alias("text_key"), F.explode(F.filter(
            text_parts(F.col("text")), lambda part: part["kind"].isNotNull())).alias("own"))
        .select("text_key", "own.kind", "own.value").distinct(), "personal-values")
    redrawn = stored(redrawn_values(occurrences.select("kind", "value").distinct(), key),
                     "redrawn")
    draws = stored(occurrences.join(redrawn, ["kind", "value"]).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat("kind", "value"), "draw")))
        .alias("draws")), "draws")

    def rewritten(text: Column, draws: Column) -> Column:
        return F.array_join(F.transform(text_parts(text), lambda part: F.when(
            part["kind"].isNull(), part["raw"]).otherwise(_dressed(
                part["kind"], part["raw"], surrogate_value(
                    key, part["kind"], part["value"], F.coalesce(F.try_element_at(
                        draws, F.concat(part["kind"], part["value"])), F.lit(0)))))), "")

    named = documents.select(F.struct("*").alias("row"))
    text = F.col("row")["text"]
    joined = named.withColumn("text_key", F.xxhash64(text)).join(draws, "text_key", "left")
    new = F.when(text.rlike(_TRACE), rewritten(text, F.col("draws"))).otherwise(text)
    return joined.select(*[new.alias(name) if name == "text" else F.col("row")[name].alias(name)
                           for name in documents.columns])


def document_surrogates(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """All columns of every document, with personal data in its text replaced by surrogates."""
    return with_surrogates(read_table(spark, root, "documents"), key)
