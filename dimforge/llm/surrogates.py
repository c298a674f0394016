"""Surrogates for personal data: each detected entity becomes another one of its kind.

A surrogate is drawn from a keyed hash of the entity, so the same entity gets the same
surrogate in every text (coreference), and nobody without the key can tell which one. It
keeps the kind and format: separators, digit and letter positions, country codes and valid
card numbers stay as they are. People are replaced name by name, keeping title, gender,
script and letter case, so all mentions of a name agree. All distinct entities and names are
then checked together: one whose surrogate is taken, or is itself real in the corpus, draws
again. Different entities thus stay different.

Everything runs as SQL functions. Only entities are shuffled, never texts without any.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.columns import set_aside
from dimforge.sources.tables import new_work_dir, write_and_reload

FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа|г-жа)"
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|господин|г-н)"
TITLE = rf"^(?:{FEMALE}|{MALE})\.? "
# Hyphens and apostrophes join parts of one name: Anna-Maria, O'Brien, d'Alba.
NAME = r"(?:[dl]['’]|[ae]l-)?\p{Lu}(?:[\p{L}\p{M}]|['’-]\p{Lu})++"
BEFORE_NAME = r"(?:(?:van|von|der|den|de|la|las|los|del|di|da|dos|du|le|ter|ten|zu|bin) |\p{Lu}\.[ -]?)"

# Country codes of one and two digits; all others have three.
COUNTRY = "(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})"

SECRET_WORDS = [form(word) for word in "password passwd secret token api_key api-key apikey secret_key access_key".split()
                for form in (str.lower, str.upper, str.capitalize)] + ["apiKey", "secretKey", "accessKey"]
INNER, OUTER = r".~!@#$%^*", r"\p{L}\p{N}_+/=-"

# Every pattern starts at a sure place and never tries long stretches twice, so long unbroken text
# costs no more than other text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+",
    "access_key": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",
    # Eight characters or more, a letter or digit among them: a blank line of a form is no secret.
    "secret": rf"(?<=[:= \"'])(?<=[:=] ?[\"']?)(?<=(?:{'|'.join(SECRET_WORDS)})[\"']? ?[:=] ?[\"']?)"
              rf"(?=[{INNER}_+/=-]*+[\p{{L}}\p{{N}}])(?=[{INNER}{OUTER}]{{7}}[{INNER}]*+[{OUTER}])(?:[{INNER}]*+[{OUTER}])++",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])\+(?:1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{8,15}|[0-9]{1,3}[ .-][0-9]{6,12}"
             r"|[0-9]{1,3}(?:[ .-][0-9]{2,9}){2,5}|[0-9]{1,3}[ .-]?\([0-9]{1,5}\)(?:[ .-]?[0-9]{2,9}){1,4})(?!\w)"
             r"|(?<![\w+.])\([0-9]{2,5}\)[ .-]?(?:[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]{7})(?!\w)"
             r"|(?<![\w+.-])(?:(?:[18][ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}[ /-][0-9]{5,8}"
             r"|0[0-9]{2}[ -][0-9]{4}[ -][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4})(?!\w|[.-]\w)",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w-])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?![\w]|\.[0-9])",
    "person": rf"(?<![\p{{L}}-])(?:{FEMALE}|{MALE})\.? (?:{BEFORE_NAME}|{NAME} ){{0,40}}{NAME}",
}
ANY = "|".join(PATTERNS.values())

# Every entity holds a digit or one of these; looking for them first spares most texts the patterns.
CLUES = ["@", "AKIA", *SECRET_WORDS, *"Mr Ms Miss Frau Madame Mme Señor Sr Herr Monsieur госпо г-".split()]

# Common given and family names to draw from, by script and gender.
NAMES = {
    ("latin", "female"): "Alice Clara Diana Elena Fiona Greta Helen Irene Julia Karen Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera Wilma",
    ("latin", "male"): "Adam Boris Carl David Erik Felix Georg Henry Ivan Jonas Karl Leon Martin Noah Oscar Peter Robert Simon Thomas Victor",
    ("latin", "family"): "Abel Becker Castro Dietrich Evans Fischer Garcia Hansen Iversen Jansen Keller Lambert Moreau Novak Olsen Pereira Quinn Romano Schmitt Turner Ulrich Vidal Winter Young Ziegler",
    ("cyrillic", "female"): "Алина Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия",
    ("cyrillic", "male"): "Антон Борис Виктор Григорий Денис Иван Максим Олег Павел Сергей",
    ("cyrillic", "family"): "Бондаренко Власенко Гончаренко Даниленко Ермоленко Захаренко Кравченко Левченко Мельниченко Назаренко Павленко Романенко Савченко Тарасенко Федоренко",
}
ALPHABETS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÖØÙÚÛÜÝČĐŁŚŠŽŻ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]


def number(digest: Column, start: int, length: int = 6) -> Column:
    return F.conv(F.substring(digest, start, length), 16, 10).cast("int")


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def scrambled(entity: Column, digest: Column, keep: int | Column = 0) -> Column:
    """Digits for digits and letters for letters, after the first ``keep`` characters."""
    digits = F.translate(digest, "abcdef", "703918")
    letters = F.translate(digest, "0123456789", "ghkmnprstv")
    hexadecimal = entity.rlike("^[0-9a-f]+$")

    def swap(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        letter = F.when(hexadecimal, F.translate(F.substr(digest, at, F.lit(1)), "0123456789", "abcdefabcd")).otherwise(
            F.substr(letters, at, F.lit(1)))
        return (
            F.when(i < keep, c).when(c.between("0", "9"), F.substr(digits, at, F.lit(1)))
            .when(c.between("a", "z"), letter).when(c.between("A", "Z"), F.upper(F.substr(letters, at, F.lit(1))))
            .when(c > "\u007f", letter).otherwise(c)
        )

    return F.array_join(F.transform(characters(entity), swap), "")


def with_check_digit(card: Column) -> Column:
    """The card number with its last digit set so that the checksum of card numbers holds."""
    head = F.substr(card, F.lit(1), F.length(card) - 1)
    plain = F.reverse(characters(F.regexp_replace(head, "[^0-9]", "")))

    def weigh(c: Column, i: Column) -> Column:
        twice = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(plain, weigh), F.lit(0), lambda a, b: a + b)
    return F.concat(head, ((10 - total % 10) % 10).cast("string"))


def kind_of(entity: Column) -> Column:
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items() if k not in ("secret", "person")], F.lit("secret"))


def surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of an entity other than a person under a secret ``key``.

    Every fourth attempt adds a digit, so that entities which fill their format find free ones too.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), attempt.cast("string"), entity), 256)
    keep = (
        F.when(kind == "access_key", 4).when(kind == "iban", 2).when(kind == "card", 1)
        .when(kind == "phone", F.length(F.regexp_extract(entity, rf"^\+{COUNTRY}", 0))).otherwise(0)
    )
    plain = scrambled(F.when(kind == "email", F.substring_index(entity, "@", 1)).otherwise(entity), digest, keep)
    more = F.substr(F.translate(digest, "abcdef", "703918"), F.lit(1), F.floor(attempt / 4).cast("int"))
    plain = F.concat(plain, more)
    # Private addresses first, then reserved ones, then any.
    network = F.when(attempt == 0, 10).when(attempt == 1, 240 + number(digest, 7, 1)).otherwise(number(digest, 7, 2))
    address = F.concat_ws(".", network.cast("string"), *[number(digest, i, 2).cast("string") for i in (1, 3, 5)])
    # Addresses at one host stay at one host.
    real_host = F.lower(F.substring_index(entity, "@", -1))
    host = F.concat(F.lit("@"), F.substring(F.sha2(F.concat_ws("\u0001", F.lit(key), real_host), 256), 1, 12), F.lit(".example.com"))
    return (
        F.when(kind == "email", F.concat(plain, host))
        .when(kind == "card", with_check_digit(plain))
        .when(kind == "ip", F.concat(address, more))
        .otherwise(plain)
    )


def name_surrogate(word: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of one name in small letters; each attempt joins one more name to it."""
    pool = F.coalesce(*[F.when(kind == " ".join(k), F.array(*map(F.lit, names.lower().split()))) for k, names in NAMES.items()])

    def part(i: Column) -> Column:
        digest = F.sha2(F.concat_ws("\u0001", F.lit(key), attempt.cast("string"), i.cast("string"), word), 256)
        return F.element_at(pool, number(digest, 1) % F.size(pool) + 1)

    return F.array_join(F.transform(F.sequence(F.lit(0), attempt), part), "-")


def distinct_surrogates(spark: SparkSession, entities: DataFrame, draw: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """A surrogate for each distinct ``entity`` of a ``kind``: no two share one, and none is an entity itself.

    ``draw`` makes a surrogate from entity, kind and number of the attempt.
    """
    base = new_work_dir(spark, "surrogates")
    real = write_and_reload(spark, entities.select("entity", "kind"), f"{base}/entities")
    drawn = real.withColumn("attempt", F.lit(0))
    turn = 0
    while True:
        drawn = drawn.withColumn("surrogate", draw(F.col("entity"), F.col("kind"), F.col("attempt")))
        drawn = write_and_reload(spark, drawn, f"{base}/draw-{turn}")
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity")).alias("owner"), F.count("*").alias("n"))
        taken = owners.where("n > 1").select("surrogate", F.col("owner.entity").alias("owner"))
        known = drawn.select("surrogate").distinct().join(real.select("entity"), F.col("surrogate") == F.col("entity"), "left_semi")
        clashes = taken.unionByName(known.withColumn("owner", F.lit(None).cast("string"))).groupBy("surrogate").agg(
            F.min("owner").alias("owner"), F.count_if(F.col("owner").isNull()).alias("real"))
        if clashes.isEmpty():
            return drawn.select("entity", "surrogate")
        again = F.col("real").isNotNull() & ((F.col("real") > 0) | (F.col("entity") != F.col("owner")))
        drawn = drawn.join(clashes, "surrogate", "left").select(
            "entity", "kind", (F.col("attempt") + F.when(again, 1).otherwise(0)).alias("attempt"))
        turn += 1


def names_in(mention: Column) -> Column:
    """The names in a mention of a person, without title, initials and words such as "von"."""
    return F.regexp_extract_all(F.regexp_replace(mention, TITLE, ""), F.lit(NAME), F.lit(0))


def person_surrogates(spark: SparkSession, mentions: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``entity`` that mentions a person.

    Each name of the corpus has one surrogate, whatever stands beside it, so "Mr. Otto Berg",
    "Mr. Berg" and "Berg" keep a common surname. Letter case does not tell names apart.
    """
    title = F.regexp_extract("entity", TITLE, 0)
    words = mentions.select("entity", title.alias("title"), F.size(names_in(F.col("entity"))).alias("n"),
                            F.posexplode(names_in(F.col("entity"))).alias("at", "word")).withColumn("name", F.lower("word"))
    # Most mentions with a title decide whether a name is a family name, and whose given name it is.
    last, female = F.col("at") == F.col("n") - 1, F.col("title").rlike(rf"^{FEMALE}[. ]")
    kinds = words.groupBy(F.col("name").alias("entity")).agg(*[
        F.avg(F.when(F.col("title") != "", is_so.cast("int"))).alias(x) for x, is_so in (("family", last), ("female", female))])
    script = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    role = F.when(F.coalesce("family", F.lit(1)) >= 0.5, "family").when(F.col("female") >= 0.5, "female").otherwise("male")
    drawn = distinct_surrogates(spark, kinds.select("entity", F.concat_ws(" ", script, role).alias("kind")),
                                lambda name, kind, attempt: name_surrogate(name, kind, key, attempt))
    capitals = F.array_join(F.transform(F.split("surrogate", "-"), F.initcap), "-")
    new = F.when(F.col("word") == F.upper("word"), F.upper("surrogate")).otherwise(capitals)
    swaps = words.join(drawn.withColumnRenamed("entity", "name"), "name").groupBy("entity").agg(
        F.sort_array(F.collect_list(F.struct("at", new.alias("new")))).alias("new"))
    # Initials move on in the alphabet by a secret number of letters, which keeps different ones different.
    shift = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    turned = [x[n:] + x[:n] for x in ALPHABETS for n in [1 + shift % (len(x) - 1)]]
    between = F.transform(F.split(F.regexp_replace("entity", TITLE, ""), NAME, -1),
                          lambda x: F.translate(x, "".join(ALPHABETS), "".join(turned)))
    return swaps.select("entity", F.concat(title, woven(between, F.col("new.new"))).alias("surrogate"))


def woven(pieces: Column, between: Column) -> Column:
    """One text from pieces and what stands between them."""
    return F.concat(
        F.array_join(F.zip_with(F.slice(pieces, 1, F.size(between)), between, lambda a, b: F.concat(a, b)), ""),
        F.element_at(pieces, -1),
    )


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str, text_col: str = "text",
                          count_col: str | None = "n_entities") -> DataFrame:
    """Replace every detected entity in each whole text; ``count_col`` says how many (None: no column).

    Names of people whom a text mentions with a title are replaced in all of that text. Rows, their
    other columns and all text between entities stay as they are. A null text stays null. A column
    named ``count_col`` is replaced.
    """
    text = F.col(text_col)
    counted = [count_col] if count_col else []
    docs, back = set_aside(docs, [text_col], counted)
    clue = functools.reduce(lambda found, c: found | text.contains(c), CLUES, text.rlike("[0-9]"))
    private = F.coalesce(clue & text.rlike(ANY), F.lit(False))
    titled = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    names = F.array_distinct(F.flatten(F.transform(titled, names_in)))
    names = F.array_union(names, F.transform(names, F.upper))
    one = F.concat(F.lit("(?:"), F.array_join("_names", "|"), F.lit(r")(?![\p{L}\p{M}\p{N}_]|['’-]\p{Lu})"))
    pattern = F.when(F.size("_names") == 0, ANY).otherwise(
        F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}\p{N}_@.'’-])"), one, F.lit("(?: "), one, F.lit(")*+")))
    touched = docs.where(private).withColumn("_key", F.md5(text.cast("binary"))).withColumn("_names", names).withColumn("_any", pattern)
    base = new_work_dir(spark, "personal-data")
    found = touched.select("_key", "_names", F.regexp_extract_all(text, F.col("_any"), F.lit(0)).alias("entities")).dropDuplicates(["_key"])
    entity = F.col("entity")
    person = entity.rlike(f"^(?:{PATTERNS['person']})$") | (F.size(F.array_except(F.split(entity, " "), F.col("_names"))) == 0)
    places = write_and_reload(spark, found.select("_key", "_names", F.posexplode("entities").alias("at", "entity")).select(
        "_key", "at", "entity", person.alias("person")), f"{base}/entities")
    distinct = places.select("entity", "person").distinct()
    people = person_surrogates(spark, distinct.where("person"), key)
    others = distinct_surrogates(spark, distinct.where("not person").select("entity", kind_of(entity).alias("kind")),
                                 lambda entity, kind, attempt: surrogate(entity, kind, key, attempt))
    drawn = people.withColumn("person", F.lit(True)).unionByName(others.withColumn("person", F.lit(False)))
    swaps = places.join(drawn, ["entity", "person"]).groupBy("_key").agg(
        F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("_new"))
    changed = touched.join(swaps, "_key").withColumn(text_col, woven(F.split(text, F.col("_any"), -1), F.col("_new.surrogate")))
    changed = changed.withColumns({c: F.size("_new") for c in counted})
    same = docs.where(~private).withColumns({c: F.lit(0) for c in counted})
    return back(same.unionByName(changed.select(*[F.col(f"`{c}`") for c in same.columns])))
