"""Surrogates for personal data in texts.

E-mail addresses, phone and card numbers, social security numbers, IP addresses,
account numbers, secrets and names after a form of address are replaced by made-up
values of the same kind, script, gender and format. A value gets the same surrogate
wherever it occurs, however it is written; no two values share one, and none is a
value that occurs in the texts. Who holds the key can repeat the assignment.

Phone numbers are found with a country code, with a leading 0 or as ten digits, so a
bare ten-digit number of another kind may be taken for one. A secret is whatever follows
"password:", "token=" and the like, unless it is a blank to fill in.

Names are detected after a form of address. Given names and surnames have surrogates of
their own, so "Mr. Karl Weber" and "Mr. Weber" stay recognizable as one person, and every
other mention of a detected name in the same text is replaced too, with its initials.

Everything is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import attach
from stridecast.session import materialize

MALE = r"Mr|Herrn?|Monsieur|Señor|Sr|господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа"
LETTER = r"[\p{L}\p{M}]"
# A name's capitalised words without a possessive s, its initials, and the small words between them.
NAME_WORD = rf"(?!(?:{FEMALE}|{MALE})(?!{LETTER}))\p{{Lu}}{LETTER}++(?:['’-](?![sS](?!{LETTER})){LETTER}++)*+"
INITIAL = r"\p{Lu}\."
PARTICLES = r"(?:(?:van|von|de[lnr]?|della|di|da|dos|du|la|le|zu[mr]?|ten|ter|bin|ibn|al|el|y) ){0,3}"
ADDRESS = rf"(?:{FEMALE}|{MALE})\.? (?:(?:Dr|Prof)\.? ){{0,2}}"
NAME_PART = rf"(?:{INITIAL} ?)*+{PARTICLES}{NAME_WORD}"
# Three words at most, after a Spanish form of address four. Where more capitalised ones follow, others have begun,
# and only the first two are taken.
FULL_NAME = (rf"(?:(?<=(?:Señora?|Sra?)\.? ){NAME_PART}(?: {NAME_PART}){{0,3}}(?! {PARTICLES}{NAME_WORD})"
             rf"|{NAME_PART}(?: {NAME_PART}){{0,2}}(?! {PARTICLES}{NAME_WORD})|{NAME_PART}(?: {NAME_PART})?|{INITIAL})")
NAME = rf"{ADDRESS}{FULL_NAME}"
SECRET_KEY = r"(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?[ \t]*+[=:][ \t]*+[\"']?"
PHONES = [
    # 212-555-0187, 1-800-555-0199, 8 (495) 123-45-67
    r"(?:(?:\+[0-9]{1,3}|[18])[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-](?:[0-9]{4}|[0-9]{2}[ .-][0-9]{2})",
    # +15551234567, +49 30 1234567, 0044 (0)20 7946 0958
    r"(?:\+|00)[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,12}",
    # 01 23 45 67 89
    r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})",
    # 030 1234567, (0171) 123 4567, 089/12 34 56 78
    r"\(?0[1-9][0-9]{1,4}\)?[ /-]{1,3}(?:[0-9]{3,4}[ -]?[0-9]{3,5}|[0-9]{2}(?:[ -]?[0-9]{2}){2,4})",
    # 5551234567, 15551234567, 0301234567
    r"(?:1?[2-9][0-9]{9}|0[1-9][0-9]{8,9})",
]
COUNTRY_CODE = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": SECRET_KEY + r"""(?:(?<=")(?=[^"\n\p{L}\p{N}]*+[\p{L}\p{N}])[^"\n]*+(?="|$)|(?<=')(?=[^'\n\p{L}\p{N}]*+[\p{L}\p{N}])[^'\n]*+(?='|$)"""
              r"""|[^\s"']*[\p{L}\p{N}][^\s"'.,;:)]*)""",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "phone": "(?:" + "|".join(PHONES) + ")(?![0-9A-Za-z])",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])",
}
# An entity starts where no word is under way.
START = r"(?<![A-Za-z0-9_.%+-])"
VALUE = START + "(?:" + "|".join(PATTERNS.values()) + ")"
ENTITY = f"{VALUE}|{START}{NAME}"

# The syllables that names are made of, and how given names end by script and gender.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wu", "za"],
    "cyrillic": ["ба", "де", "фи", "го", "ху", "ка", "ле", "ми", "но", "пу", "ра", "се", "ти", "во", "ву", "за"],
}
GIVEN_ENDINGS = {"latin-f": "lina", "latin-m": "bert", "cyrillic-f": "лина", "cyrillic-m": "мир"}


def name_parts(text: Column) -> Column:
    """The words of all names after a form of address: kind, lower-case word, value and spelling."""
    def parts(name: Column) -> Column:
        words = F.regexp_extract_all(F.regexp_replace(name, f"^{ADDRESS}", ""), F.lit(NAME_WORD), F.lit(0))
        gender = F.when(name.rlike(rf"^(?:{FEMALE})\b"), "f:").otherwise("m:")

        def part(word: Column, i: Column) -> Column:
            last = i == F.size(words) - 1
            return F.struct(F.when(last, "surname").otherwise("given").alias("kind"), F.lower(word).alias("word"),
                            F.concat(F.when(last, "").otherwise(gender), F.lower(word)).alias("value"), word.alias("written"))
        return F.transform(words, part)
    # Given names come first, so "Mr. Karl" is the Karl of "Mr. Karl Weber".
    return F.sort_array(F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(START + NAME), F.lit(0)), parts))))


def entity_pattern(text: Column, names: Column) -> Column:
    """Pattern of all that is replaced in a text: values, the words of its names, and initials beside those."""
    spellings = F.flatten(F.transform(names["written"], lambda word: F.array(word, F.upper(word), F.initcap(word))))
    # Longer names come before those they begin with; without any, nothing fits.
    name = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.array_union(spellings, F.array(F.lit("(?!)"))), False), "|"),
                    F.lit(rf")(?!{LETTER}|[0-9_])"))
    named = F.concat(F.lit(rf"{VALUE}|(?<!{LETTER}|[0-9_])(?:"), name,
                     F.lit(rf"|{INITIAL}(?= ?(?:{INITIAL} ?){{0,3}}{PARTICLES}"), name,
                     F.lit(rf")|(?<=(?:{FEMALE}|{MALE}|Dr|Prof)\.? ){INITIAL}|(?<="), name, F.lit(rf" ){INITIAL})"))
    return F.when(text.rlike(START + NAME), named).otherwise(F.lit(VALUE))


def entity_type(entity: Column) -> Column:
    """Kind of a detected entity: the first pattern that fits it whole."""
    return F.coalesce(*[F.when(entity.rlike(rf"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()])


def canonical(kind: Column, entity: Column) -> Column:
    """One spelling for all ways to write the same value."""
    alphanumeric = F.regexp_replace(entity, "[^A-Za-z0-9]", "")
    digits = F.regexp_replace(entity, "[^0-9]", "")
    # A phone number counts without its country code and the 0, 1 or 8 dialled before it within a country.
    national = (F.when(entity.rlike(r"^(?:\+|00)"), F.regexp_replace(digits, f"^(?:00)?{COUNTRY_CODE}0?", ""))
                .otherwise(F.regexp_replace(digits, "^(?:0|[18](?=[0-9]{10}$))", "")))
    return (F.when(kind == "email", F.lower(entity))
            .when(kind == "phone", national)
            .when(kind == "secret", F.regexp_replace(entity, f"^{SECRET_KEY}", ""))
            .when(kind == "initial", F.lower(F.left(entity, F.lit(1))))
            .when(kind == "ip", entity)
            .otherwise(F.upper(alphanumeric)))


def _hex_number(digest: Column, at: int | Column, digits: int = 4) -> Column:
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(digest, at, F.lit(digits)), 16, 10).cast("int")


def _redrawn(text: Column, digest: Column) -> Column:
    """Replace each letter by a letter of its case and each digit by a digit, drawn from the digest.

    Letters up to f stay within a to f, so a hexadecimal value remains one.
    """
    def draw(sign: Column, i: Column) -> Column:
        # 64 digits of the digest are read again, shifted, for longer values.
        n = _hex_number(F.concat(digest, digest), (i * 5) % 61 + 1) + i
        letter = F.chr(F.lit(97) + n % F.when(F.lower(sign) <= "f", 6).otherwise(26))
        return (F.when(sign.rlike("[0-9]"), (n % 10).cast("string")).when(sign.rlike("[a-z]"), letter)
                .when(sign.rlike("[A-Z]"), F.upper(letter)).otherwise(sign))
    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _with_check_digit(number: Column) -> Column:
    """Set the last digit so that the card number passes the Luhn check."""
    body = F.reverse(F.substring(number, F.lit(1), F.length(number) - 1))
    doubled = F.transform(F.split(body, ""), lambda d, i: F.when(
        i % 2 == 0, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")).cast("int"))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.reverse(body), ((10 - total % 10) % 10).cast("string"))


def _syllables(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}"), F.array(*map(F.lit, SYLLABLES["cyrillic"]))).otherwise(
        F.array(*map(F.lit, SYLLABLES["latin"])))


def first_syllable(name: Column, key: str) -> Column:
    """How the surrogate of a given name begins: by the name's initial, so that a lone initial can follow it."""
    initial = F.left(name, F.lit(1))
    others = F.filter(_syllables(name), lambda syllable: ~syllable.startswith(initial))
    return F.get(others, _hex_number(F.sha2(F.concat_ws("|", F.lit(key), initial, F.lit(key)), 256), 1) % F.size(others))


def keyed_digest(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """What a value's surrogate is drawn from; another one for each attempt."""
    return F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string"), F.lit(key)), 256)


def surrogate(kind: Column, value: Column, attempt: Column, digest: Column, key: str) -> Column:
    """Canonical surrogate of a canonical value, drawn from its digest."""
    # Only ASCII letters are drawn anew, so a secret's other letters become such first.
    redrawn = _redrawn(F.when(kind == "secret", F.regexp_replace(value, r"[^\x00-\x7F]", "x")).otherwise(value), digest)

    def syllables(count: Column) -> Column:
        known = _syllables(value)
        return F.array_join(F.transform(F.split(F.substring(digest, F.lit(1), count), ""),
                                        lambda digit: F.get(known, F.conv(digit, 16, 10).cast("int"))), "")

    ending = F.create_map(*[F.lit(x) for pair in GIVEN_ENDINGS.items() for x in pair])[
        F.concat(F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic-").otherwise("latin-"), F.left(value, F.lit(1)))]
    return (F.when(kind == "email", F.concat(F.substring_index(redrawn, "@", 1), F.lit("@"), F.substring(digest, 1, 6),
                                             F.lit(".example.org")))
            .when(kind == "phone", F.concat((_hex_number(digest, 1) % 8 + 2).cast("string"), F.substring(redrawn, 2, 40)))
            .when(kind == "card", _with_check_digit(F.concat(F.left(value, F.lit(1)), F.substring(redrawn, 2, 40))))
            .when(kind == "ssn", F.concat(F.lit("9"), F.substring(redrawn, 2, 8)))
            .when(kind == "iban", F.concat(F.left(value, F.lit(2)), F.substring(redrawn, 3, 40)))
            .when(kind == "ip", F.concat_ws(".", *[(_hex_number(digest, at) % 223 + 1).cast("string")
                                                  for at in (1, 5, 9, 13)]))
            # Names and secrets grow with every attempt, so there is always a free surrogate.
            .when(kind == "surname", syllables(attempt + 5))
            .when(kind == "given", F.concat(F.left(value, F.lit(2)), first_syllable(F.substring(value, 3, 99), key),
                                            syllables(attempt + 2), ending))
            .otherwise(F.concat(redrawn, F.substring(digest, F.lit(1), attempt))))


def in_format_of(kind: Column, entity: Column, value: Column) -> Column:
    """Write a canonical surrogate the way the entity was written."""
    # What is dialled before the national number is kept.
    head = F.when(kind == "phone", F.length(F.regexp_replace(entity, "[^0-9]", "")) - F.length(value)).otherwise(0)

    def place(sign: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), "[^A-Za-z0-9]", "")) - head
        return F.when(sign.rlike("[A-Za-z0-9]") & (before >= 0), F.substring(value, before + 1, F.lit(1))).otherwise(sign)

    return (F.when(kind.isin("email", "ip"), value)
            .when(kind == "secret", F.concat(F.regexp_extract(entity, f"^{SECRET_KEY}", 0), value))
            .when(kind == "initial", F.concat(F.upper(value), F.lit(".")))
            .when(kind.isin("given", "surname"), F.when(entity == F.upper(entity), F.upper(F.regexp_replace(value, "^[fm]:", "")))
                  .otherwise(F.initcap(F.regexp_replace(value, "^[fm]:", ""))))
            .otherwise(F.array_join(F.transform(F.split(entity, ""), place), "")))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Give each distinct (kind, value) a surrogate that no other value has and that isn't a value itself.

    Whoever loses a collision draws again; those settled earlier keep theirs.
    """
    originals = materialize(values.select("kind", "value").distinct())
    drawn = originals.withColumn("attempt", F.lit(0))
    while True:
        value = F.col("kind"), F.col("value"), F.col("attempt")
        # Digests are stored first; otherwise Spark would compute one anew for every letter drawn from it.
        drawn = materialize(drawn.withColumn("digest", keyed_digest(*value, key)))
        drawn = materialize(drawn.withColumn("surrogate", surrogate(*value, F.col("digest"), key)))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        taken = originals.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = materialize(drawn.join(owners, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
                             .withColumn("again", F.col("real").isNotNull() | (F.col("owner.value") != F.col("value"))))
        if judged.where("again").isEmpty():
            return judged.select("kind", "value", "surrogate")
        drawn = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the personal data of each text by surrogates.

    Returns one row per input row: doc_id, text and n_replaced. Texts without personal
    data, empty and null ones come back as they are. Each word of a name counts as one. Repeated rows are treated alike.
    An empty table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    has_entity = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    found = materialize(texts.where(has_entity)
                        .withColumn("row", F.monotonically_increasing_id())
                        .withColumn("names", name_parts(F.col("text")))
                        .withColumn("entities", F.regexp_extract_all(
                            "text", entity_pattern(F.col("text"), F.col("names")), F.lit(0))))
    part = F.get(F.filter("names", lambda name: name["word"] == F.lower(F.col("entity"))), 0)
    places = (found.select("row", "names", F.posexplode("entities").alias("place", "entity"))
              .withColumn("part", part)
              .withColumn("kind", F.coalesce(F.col("part.kind"), F.when(F.col("entity").rlike(f"^{INITIAL}$"), "initial"),
                                             entity_type(F.col("entity"))))
              .withColumn("value", F.coalesce(F.col("part.value"), canonical(F.col("kind"), F.col("entity"))))
              .select("row", "place", "entity", "kind", "value", F.struct("kind", "value").alias("same")))
    table = assign_surrogates(places.where("kind <> 'initial'"), key).select(F.struct("kind", "value").alias("same"), "surrogate")
    new = F.coalesce("surrogate", F.left(first_syllable(F.col("value"), key), F.lit(1)))
    written = attach(places, table, "same").select(
        "row", F.struct("place", in_format_of(F.col("kind"), F.col("entity"), new).alias("new")).alias("new"))
    by_row = written.groupBy("row").agg(F.array_sort(F.collect_list("new")).alias("new"))
    between = F.split("text", entity_pattern(F.col("text"), F.col("names")), -1)
    # A form of address may stand before nothing that is replaced.
    none = F.array().cast("array<struct<place:int,new:string>>")
    replaced = found.join(by_row, "row", "left").withColumn("new", F.coalesce("new", none)).select(
        "doc_id", F.array_join(F.zip_with(between, "new.new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        .alias("text"), F.size("new").alias("n_replaced"))
    return texts.where(~has_entity).withColumn("n_replaced", F.lit(0)).unionByName(replaced)
