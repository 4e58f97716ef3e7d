"""Replace personal data in texts with surrogates.

E-mail addresses, phone numbers, card and account numbers, network addresses,
secret keys and titled names are detected by pattern. Each gets a surrogate of
the same type that depends on a secret key: digits become digits, letters become
letters of the same script and case, vowels stay vowels, separators stay in
place, card numbers keep a valid check digit, and a name's new first name
matches the gender of its title.

The same entity gets the same surrogate in every document, also where it is
written with other separators or in capitals. A title with a surname gets the new
surname of the full name in the same text. All surrogates are compared
across the corpus: if two entities share one, or one equals a real entity, the
later entity draws again, so different people stay different.

Texts without personal data are passed on as they are and are not shuffled.

Defined cases: null texts stay null and empty texts empty. Repeated rows come out
repeated. Only id and text are returned, with ``n_private``, the number of places
replaced; other columns are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsim.sources.shared import checkpoint_root

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Г-н"
#: Countries by the length of their account numbers, without the country and the check digits.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    21: "LY|PT|ST", 22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
ACCOUNTS = "|".join(rf"(?:{c})\d\d(?: ?[A-Z\d]){{{n}}}(?![\p{{L}}\d])" for n, c in ACCOUNT_LENGTHS.items())
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)*\.\p{L}[\p{L}\p{M}]+",
    "phone": r"(?:\+\d{1,3}[ -]?)?\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ -]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "account": rf"(?<![\p{{L}}\d])(?=[A-Z]{{2}}\d\d)(?:{ACCOUNTS}|[A-Z]{{2}}\d\d(?: ?\d{{4}}){{3,6}}(?!\d))"
    r"|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "secret": r"(?<![\p{L}\d])(?:(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}|A[KS]IA[0-9A-Z]{16}|gh[opsru]_[0-9A-Za-z]{36,}"
    r"|(?:sk|pk|rk)[-_](?:live|test|proj)[-_][0-9A-Za-z_-]{20,}|AIza[0-9A-Za-z_-]{35})(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
#: Entities start with a digit, a sign of a phone number, or not after a letter;
#: testing that first skips most places inside words.
ANY = r"(?:(?=[\d+(])|(?<!\p{L}))(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"

FIRST_NAMES = {
    ("latin", "female"): "Anna Clara Elena Emma Julia Laura Lucia Maria Nina Paula Sara Sofia",
    ("latin", "male"): "Adam Bruno David Felix Hugo Jonas Leo Lucas Martin Oscar Pablo Simon",
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("cyrillic", "male"): "Антон Борис Виктор Денис Иван Максим Олег Павел",
}

#: Letters are replaced within their group, so that words keep script and sound.
#: Letters without a group are replaced by others among their neighbours in Unicode.
LETTER_GROUPS = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèìòùâêîôûäëïöü",
    "çñß",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]
NUMBERS = ("phone", "card", "account")
NEIGHBOURS = 32
#: Surrogates get one character longer after so many draws.
DRAWS_PER_LENGTH = 8


def kind_of(found: Column) -> Column:
    """The type of a detected entity; the first pattern that fits it whole."""
    return F.coalesce(*[F.when(found.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("secret"))


def identity(kind: Column, found: Column) -> Column:
    """What all spellings of one entity have in common."""
    return F.lower(
        F.when(kind.isin(*NUMBERS), F.regexp_replace(found, r"[^\p{L}\d]", ""))
        .when(kind == "name", F.regexp_replace(found, r"^(\S+)\. ", "$1 "))
        .otherwise(found)
    )


def _draw(seed: Column, place: Column, size: int | Column) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(size) if isinstance(size, int) else size).cast("int")


def _neighbour(seed: Column, char: Column, place: Column) -> Column:
    """Another letter, or another digit, of the script of ``char``."""
    start = F.floor(F.ascii(char) / NEIGHBOURS) * NEIGHBOURS
    near = F.transform(
        F.sequence(start, start + NEIGHBOURS - 1),
        lambda code: F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
    )
    alike = F.filter(
        near,
        lambda c: c.rlike(r"[\p{L}\p{N}]") & (c.rlike(r"\p{L}") == char.rlike(r"\p{L}")) & (c == F.lower(c)) & (c != char),
    )
    return F.coalesce(F.get(alike, _draw(seed, place, F.greatest(F.size(alike), F.lit(1)))), char)


def _letters(seed: Column, text: Column) -> Column:
    """Replace every digit and letter within its group."""

    def one(char: Column, place: Column) -> Column:
        out = F.when(char.rlike(r"\d"), _draw(seed, place, 10).cast("string"))
        for group in LETTER_GROUPS:
            other = F.substring(F.lit(group), _draw(seed, place, len(group)) + 1, F.lit(1))
            out = out.when(F.lit(group).contains(char), other)
        return out.when(char.rlike(r"[\p{L}\p{N}]"), _neighbour(seed, char, place)).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid, for all digits before it."""
    length = F.length(digits)
    doubled = F.transform(
        F.split(digits, ""),
        lambda d, i: F.when((length - i) % 2 == 1, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10)
        .otherwise(d.cast("int"))
        .cast("int"),
    )
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string")


def surrogate(kind: Column, entity: Column, key: str, draw: Column) -> Column:
    """The surrogate identity of an entity at its ``draw``-th try."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, draw.cast("string")), 256)
    plain = _letters(seed, entity)
    extra = F.substring(F.repeat(seed, 8), F.lit(1), F.floor(draw / DRAWS_PER_LENGTH).cast("int"))
    more_letters, more_digits = F.translate(extra, "0123456789", "ghijklmnop"), F.translate(extra, "abcdef", "012345")
    octets = F.array_join(
        F.transform(F.split(entity, r"\."), lambda _, i: (_draw(seed, i, 254) + 1).cast("string")), "."
    )
    body = F.substring(plain, 1, 15)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.length(entity) / 64)), lambda i: F.sha2(F.concat(seed, i.cast("string")), 256)
    )
    title = F.regexp_extract(entity, r"^\S+", 0)
    female = title.rlike(f"(?i)^(?:{FEMALE_TITLES.lower()})\\.?$")
    cyrillic = title.rlike(r"\p{IsCyrillic}")

    def first(script: str) -> Column:
        pick = lambda g: F.element_at(
            F.array(*[F.lit(n) for n in FIRST_NAMES[script, g].split()]),
            _draw(seed, F.lit(-1), len(FIRST_NAMES[script, g].split())) + 1,
        )
        return F.when(female, pick("female")).otherwise(pick("male"))

    name = F.concat_ws(
        " ",
        title,
        F.lower(F.when(cyrillic, first("cyrillic")).otherwise(first("latin"))),
        F.concat(_letters(seed, F.regexp_extract(entity, r"(\S+)$", 1)), more_letters),
    )
    return (
        F.when(kind == "address", octets)
        .when(kind == "card", F.concat(body, _check_digit(body)))
        .when(kind == "name", name)
        .when(
            (kind == "secret") & entity.rlike("^[0-9a-f]+$"),
            F.substring(F.array_join(blocks, ""), F.lit(1), F.length(entity)),
        )
        .when(kind == "email", F.concat(more_letters, plain))
        .otherwise(F.concat(plain, more_digits))
    )


def in_the_style_of(kind: Column, found: Column, new: Column) -> Column:
    """Write a surrogate with the separators and capitals of the text it replaces."""
    capitals = F.upper(new)  # letters in account numbers
    numbers = F.array_join(
        F.transform(
            F.split(found, ""),
            lambda c, i: F.when(
                c.rlike(r"[\p{L}\d]"),
                F.substring(
                    capitals, F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"[^\p{L}\d]", "")), F.lit(1)
                ),
            ).otherwise(c),
        ),
        "",
    )
    numbers = F.concat(numbers, F.substring(new, F.length(F.regexp_replace(found, r"[^\p{L}\d]", "")) + 1, F.length(new)))
    letters = F.array_join(
        F.transform(
            F.split(new, ""),
            lambda c, i: F.when(F.substring(found, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c),
        ),
        "",
    )
    name = F.concat(F.regexp_extract(found, r"^\S+", 0), F.initcap(F.regexp_extract(new, r"^\S+( .*)$", 1)))
    return F.when(kind.isin(*NUMBERS), numbers).when(kind == "name", name).otherwise(letters)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give all entities surrogates that differ from each other and from all entities.

    ``entities`` has distinct rows of ``kind`` and ``entity``; ``new`` is added.
    """
    named = entities.withColumn("draw", F.lit(0))
    while True:
        named = named.withColumn("new", surrogate(F.col("kind"), F.col("entity"), key, F.col("draw"))).checkpoint()
        owners = named.groupBy("kind", "new").agg(F.min("entity").alias("owner"))
        real = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("real"))
        clash = F.col("real").isNotNull() | (F.col("entity") != F.col("owner"))
        judged = (
            named.join(owners, ["kind", "new"]).join(real, ["kind", "new"], "left").withColumn("clash", clash)
        ).checkpoint()
        if judged.where("clash").isEmpty():
            return named.select("kind", "entity", "new")
        named = judged.select("kind", "entity", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))


def replace_private_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return every text with its personal data replaced."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    affected = texts.where(F.col("text").rlike(ANY))
    same_person = Window.partitionBy("doc", "kind", "short")
    places = (
        affected.select("doc", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("found"))
        .withColumn("kind", kind_of(F.col("found")))
        .withColumn("entity", identity(F.col("kind"), F.col("found")))
        # A title with a surname only means the person whose full name the text gives.
        .withColumn("short", F.when(F.col("kind") == "name", F.regexp_replace("entity", r"^(\S+) \S+ (\S+)$", "$1 $2")))
        .withColumn("full", F.min(F.when(F.col("short") != F.col("entity"), F.col("entity"))).over(same_person))
        .withColumn("surname_only", F.col("full").isNotNull() & (F.col("short") == F.col("entity")))
        .withColumn("entity", F.when(F.col("surname_only"), F.col("full")).otherwise(F.col("entity")))
        .select("doc", "found", "kind", "entity", "surname_only")
        .checkpoint()
    )
    surrogates = distinct_surrogates(places.select("kind", "entity").distinct().checkpoint(), key)
    replacements = (
        places.join(surrogates, ["kind", "entity"])
        .withColumn(
            "new", F.when(F.col("surname_only"), F.regexp_replace("new", r"^(\S+) .* (\S+)$", "$1 $2")).otherwise(F.col("new"))
        )
        .select("doc", "found", in_the_style_of(F.col("kind"), F.col("found"), F.col("new")).alias("new"))
        .distinct()
        .groupBy("doc")
        .agg(F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("by"))
    )
    pieces, found = F.split("text", ANY, -1), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    joined = F.zip_with(pieces, found, lambda p, f: F.concat(p, F.coalesce(F.try_element_at("by", f), f, F.lit(""))))
    changed = affected.join(replacements, F.equal_null(affected["doc"], replacements["doc"])).select(
        affected["doc"].alias(id_col),
        F.array_join(joined, "").alias(text_col),
        F.size(found).cast("long").alias("n_private"),
    )
    clean = texts.where(~F.coalesce(F.col("text").rlike(ANY), F.lit(False)))
    return changed.union(clean.select("doc", "text", F.lit(0).cast("long")))


def documents_without_private_data(spark: SparkSession, tables_dir: str, key: str = "rotate-me") -> DataFrame:
    """Replace the personal data of all documents under ``key``."""
    return replace_private_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
