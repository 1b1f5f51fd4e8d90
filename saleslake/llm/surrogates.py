"""Replace personal data with surrogates that keep a text natural and its links intact.

Mail and network addresses, phone, card and account numbers are found by pattern, names behind a
title or by a common first name; the words of a name found are also found where they stand alone in
the same text.  A surrogate is derived from a secret key and the entity, so an entity has the same
surrogate wherever it occurs.  It keeps type and format: separators, letter case, a phone's
country code; a name keeps its title, the title's gender and its script.

Two entities may draw the same surrogate, or one that is somebody's real value.  All distinct
entities are therefore compared, and those that collide draw again until none does.  Surnames are
compared with each other, first names among people of one surname, so no two full names become one;
names grow longer with each draw, so they never run out.  Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import read, stored

# Tells how often an entity has drawn before.
Turn = Callable[[Column], Column]

# Titles that tell a name's gender.
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|MRS|FRAU|MADAME|госпожа|κυρία"
MALE = "Mr|Herr|Monsieur|Señor|Sr|MR|HERR|MONSIEUR|господин|κύριος"
# First names that tell a person without a title.  Names that are also common words are left out.
WOMEN = ("Alice|Amanda|Andrea|Anna|Anne|Barbara|Carmen|Caroline|Catherine|Christine|Clara|Claudia|Deborah|Elena|"
         "Elizabeth|Emily|Emma|Eva|Hannah|Helen|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Laura|Linda|Lisa|"
         "Lucy|Maria|Marie|Martha|Mary|Michelle|Monika|Nancy|Nicole|Nora|Olivia|Patricia|Rachel|Rebecca|Sandra|"
         "Sarah|Sofia|Sophie|Stephanie|Susan|Анна|Елена|Ирина|Мария|Ольга|Άννα|Ελένη|Μαρία")
MEN = ("Adam|Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|"
       "Francisco|Frederick|George|Hans|Henry|James|Jason|John|Jonathan|José|Joseph|Juan|Karl|Kevin|Lucas|Luis|"
       "Martin|Matthew|Michael|Nicholas|Oliver|Oscar|Patrick|Paul|Peter|Philip|Pierre|Richard|Robert|Ronald|"
       "Simon|Stephen|Steven|Thomas|William|Иван|Олег|Павел|Γιώργος|Νίκος|Πέτρος")
TITLE = rf"^(?:{FEMALE}|{MALE})\.? "
UNTITLED = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{WOMEN}|{MEN}) \p{{Lu}}\p{{L}}+"
NAME = rf"(?<!\p{{L}})(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?|{UNTITLED}"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "address": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
             r"|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])|(?<![\p{L}\d.-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![ -]?\d)",
    "number": r"(?<![\p{L}\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4}"
              r"|[A-Z]{2}\d{2}(?: ?\d{4}){3,7})(?![\p{L}\d-])",
    "name": NAME,
}
ENTITY = "|".join(PATTERNS.values())
# Texts without a digit, an at sign or a name hold no entity; most texts are done with this.
HINT = rf"[0-9@]|(?:{FEMALE}|{MALE})\.? \p{{Lu}}|{UNTITLED}"

# What stays of a phone number: the 0 before an area code, or the country code, which tells its own
# length, however the number is written.
COUNTRY = r"^0(?=\d{2,4}[ -]\d{3,4}[ -]\d{3,4}$)|^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d(?:\D*\d){2})"

# First names by gender and script, endings of further ones, and syllables that names are made of.
FIRST_NAMES = {
    "latin": {True: ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"],
              False: ["Adam", "Daniel", "David", "Lucas", "Martin", "Oscar", "Paul", "Simon"]},
    "cyrillic": {True: ["Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга", "София", "Юлия"],
                 False: ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"]},
    "greek": {True: ["Άννα", "Ειρήνη", "Ελένη", "Ζωή", "Κλειώ", "Μαρία", "Νίκη", "Σοφία"],
              False: ["Άρης", "Γιώργος", "Ιάσων", "Κώστας", "Νίκος", "Πάνος", "Πέτρος", "Τάσος"]},
}
ENDINGS = {"latin": {True: "na", False: "n"}, "cyrillic": {True: "на", False: "н"}, "greek": {True: "να", False: "ς"}}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va",
    "cyrillic": "ба бе бо ва ве во га го да де до за зе ка ко ла ле ло ма ме мо на не но ра ре ро са се со та то",
    "greek": "βα βε βο γα γε δα δε δο ζα ζε κα κε κο λα λε λο μα με μο να νε νο πα πε πο ρα ρε ρο σα σε τα το",
}


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _is(m: Column, kind: str) -> Column:
    """Whether a match is of this kind, told by its first characters alone."""
    name = m.rlike(rf"^(?:(?:{FEMALE}|{MALE})\.?|{WOMEN}|{MEN}) \p{{Lu}}") & ~m.contains("@")
    return {"name": name, "mail": m.contains("@"),
            "address": m.rlike(r"^\d{1,3}(\.\d{1,3}){3}$")}[kind]


def entity(m: Column) -> Column:
    """What a match refers to: a surname, or a value without case and separators."""
    value = F.when(_is(m, "mail"), F.lower(m)).when(_is(m, "address"), m).otherwise(
        F.regexp_replace(m, r"[^\p{L}\d]", ""))
    return F.when(_is(m, "name"), F.lower(F.regexp_extract(m, r"(\p{L}+)$", 1))).otherwise(value)


def _draws(key: str, of: Column, turn: Column) -> Column:
    """64 pseudo-random bytes as hexadecimal text."""
    return F.sha2(F.concat_ws("\u0001", F.lit(key), of, turn.cast("string")).cast("binary"), 512)


def _draw(draws: Column, k: Column) -> Column:
    """The k-th of the draws, from 0 to 65535; they repeat after 31."""
    return F.conv(F.substring(draws, (k % 31 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")


def _redrawn(m: Column, draws: Column, first: Column) -> Column:
    """The value with each letter and digit from ``first`` on replaced by another of its kind.

    Separators do not count for the draws, so all written forms of a value get the same ones.
    """
    def char(k: Column) -> Column:
        c = F.substring(m, k, F.lit(1))
        v = _draw(draws, F.length(F.regexp_replace(F.substring(m, F.lit(1), k), r"[^\p{L}\d]", "")))
        return (F.when((k < first) | ~c.rlike(r"[\p{L}\d]"), c).when(c.rlike(r"\d"), (v % 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.char(65 + v % 26)).otherwise(F.char(97 + v % 26)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(m)), char), "")


def _female(m: Column) -> Column:
    return m.rlike(rf"^(?:{FEMALE})\.? ") | (~m.rlike(TITLE) & m.rlike(rf"^(?:{WOMEN}) "))


def _first(m: Column) -> Column:
    """The first name of a name, empty if it has none."""
    return F.regexp_extract(F.regexp_replace(m, TITLE, ""), r"^(\p{L}+) ", 1)


def person(m: Column) -> Column:
    """First name and surname with the gender: an entity of its own, told from others by its spaces."""
    return F.concat_ws(" ", F.when(_female(m), "f").otherwise("m"), F.lower(_first(m)), entity(m))


def entities(m: Column) -> Column:
    """The entity of a match, and for a full name the person too."""
    return F.when(_is(m, "name") & (_first(m) != ""), F.array(entity(m), person(m))).otherwise(F.array(entity(m)))


def _by_script(name: Column, made: Callable[[str], Column]) -> Column:
    """What is made for the script that a name ends in."""
    return (F.when(name.rlike(r"\p{IsCyrillic}$"), made("cyrillic"))
            .when(name.rlike(r"\p{IsGreek}$"), made("greek")).otherwise(made("latin")))


def _syllables(script: str, draws: Column, n: Column) -> Column:
    syllables = F.array(*map(F.lit, SYLLABLES[script].split()))
    return F.array_join(F.transform(F.sequence(F.lit(1), n.cast("int")), lambda k: F.element_at(
        syllables, _draw(draws, k) % F.size(syllables) + 1)), "")


def _new_first(m: Column, key: str, turn: Column) -> Column:
    """A first name of the same gender and script: a usual one first, then made-up ones that grow."""
    def made(script: str, draws: Column) -> Column:
        def of(female: bool) -> Column:
            usual = FIRST_NAMES[script][female]
            longer = F.initcap(F.concat(_syllables(script, draws, turn + 1), F.lit(ENDINGS[script][female])))
            return F.when(turn > 0, longer).otherwise(
                F.element_at(F.array(*map(F.lit, usual)), _draw(draws, F.lit(0)) % len(usual) + 1))
        return F.when(_female(m), of(True)).otherwise(of(False))
    return _once(_draws(key, person(m), turn), lambda draws: _by_script(m, lambda script: made(script, draws)))


def _name(m: Column, key: str, turn: Turn) -> Column:
    surname = F.regexp_extract(m, r"(\p{L}+)$", 1)
    first = F.when(_first(m) == "", "").otherwise(
        F.concat(_once(turn(person(m)), lambda n: _new_first(m, key, n)), F.lit(" ")))
    last = _once(F.lower(surname), lambda of: _once(turn(of), lambda n: _once(_draws(key, of, n), lambda draws: (
        _by_script(of, lambda script: F.initcap(_syllables(script, draws, n + 4)))))))
    capitals = (F.length(surname) > 1) & (surname == F.upper(surname))
    return F.concat(F.regexp_extract(m, TITLE, 0), _once(
        F.concat(first, last), lambda name: F.when(capitals, F.upper(name)).otherwise(name)))


def surrogate(m: Column, key: str, turn: Turn) -> Column:
    """The replacement of a match; ``turn`` tells how often an entity has drawn before."""
    def value(draws: Column) -> Column:
        octets = F.concat_ws(".", *[(_draw(draws, F.lit(k)) % 254 + 1).cast("string") for k in range(4)])
        country = F.length(F.regexp_extract(m, COUNTRY, 0))
        local = _redrawn(F.substring_index(m, "@", 1), draws, F.lit(1))
        host = F.concat(F.lit("mail"), (_draw(draws, F.lit(30)) % 1000).cast("string"), F.lit(".example"))
        return (F.when(_is(m, "mail"), F.concat(local, F.lit("@"), host)).when(_is(m, "address"), octets)
                .otherwise(_redrawn(m, draws, country + 1)))
    draws = _once(entity(m), lambda of: _draws(key, of, turn(of)))
    return F.when(_is(m, "name"), _name(m, key, turn)).otherwise(_once(draws, value))


def collisions(mentions: DataFrame, key: str) -> DataFrame:
    """Entities that must draw again, with the ``turn`` at which their surrogate is their own.

    ``mentions`` has one match ``m`` a row and one of its entities.  Of the entities that share a
    surrogate the first keeps it; one whose surrogate is a real value gives it up.  People share a
    surrogate if their surname and their new first name are equal: surnames have their own check.
    """
    real = stored(mentions.groupBy("entity").agg(F.min("m").alias("m")), "entities")
    m, turn = F.col("m"), F.col("turn")
    mask = F.when(F.col("entity").contains(" "), F.concat_ws(" ", _new_first(m, key, turn), entity(m))) \
        .otherwise(_once(surrogate(m, key, lambda _: turn), entity))
    drawn = lambda rows: rows.withColumn("mask", mask)
    settled = drawn(real.withColumn("turn", F.lit(0)))
    while True:
        first = settled.groupBy("mask").agg(F.min("entity").alias("first"), F.count("*").alias("n"))
        taken = settled.join(real.select(F.col("entity").alias("mask")), "mask", "left_semi").select("entity")
        shared = settled.join(first.where("n > 1"), "mask").where("entity != first").select("entity")
        again = stored(taken.union(shared).distinct(), "colliding")
        if again.isEmpty():
            return settled.where("turn > 0").select("entity", "turn")
        later = turn + F.when(F.col("again"), 1).otherwise(0)
        settled = stored(drawn(settled.drop("mask").join(again.withColumn("again", F.lit(True)), "entity", "left")
                               .withColumn("turn", later).drop("again")), "settled")


def _known_names(names: Column, key: str, turn: Turn) -> Column:
    """Surnames, then first names, of the names found in small letters, each with its surrogate."""
    def words(part: Callable[[Column], Column]) -> Column:
        return F.transform(names, lambda m: F.struct(
            F.lower(part(m)).alias("word"), F.initcap(_once(_name(m, key, turn), part)).alias("mask")))
    surname = lambda m: F.regexp_extract(m, r"(\p{L}+)$", 1)
    return F.filter(F.concat(words(surname), words(_first)), lambda n: n["word"] != "")


def _with_names(known: Column) -> Column:
    """The pattern of all entities and of the known names standing alone, capitalized or in capitals."""
    words = F.transform(known, lambda n: F.concat_ws("|", F.initcap(n["word"]), F.upper(n["word"])))
    alone = F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(F.array_distinct(words), "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(known) > 0, alone).otherwise(ENTITY)


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """The same rows with all personal data in ``text_col`` replaced and counted in ``count_col``.

    Null texts stay null with count 0; empty texts stay empty; repeated rows get equal results.
    An input column named ``count_col`` is replaced, all others stay.
    """
    text = F.col(text_col)
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    mentions = docs.select(F.md5(text).alias("hash"), F.explode(found).alias("m")).distinct()
    mentions = stored(mentions.withColumn("entity", F.explode(entities(F.col("m")))), "mentions")
    turns = (mentions.join(collisions(mentions, key), "entity")
             .groupBy("hash").agg(F.map_from_entries(F.collect_set(F.struct("entity", "turn"))).alias("turns")))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    own = own.withColumn("hash", F.md5(F.col("doc")[text_col])).join(turns, "hash", "left")
    text = F.col("doc")[text_col]
    turn = lambda of: F.coalesce(F.try_element_at("turns", of), F.lit(0))
    names = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(NAME), F.lit(0)))
    own = own.withColumn("names", F.coalesce(names, F.array().cast("array<string>")))
    own = own.withColumn("known", _known_names(F.col("names"), key, turn))
    own = own.withColumn("pattern", _with_names(F.col("known")))
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.col("pattern"), F.lit(0)))
    between = F.split(text, F.col("pattern"))

    def mask(m: Column) -> Column:
        name = F.get(F.filter("known", lambda n: n["word"] == F.lower(m)), F.lit(0))["mask"]
        alone = F.when(m == F.upper(m), F.upper(name)).otherwise(name)
        return F.when(m.rlike(r"^\p{L}+$"), alone).otherwise(surrogate(m, key, turn))

    pieces = F.transform("found", lambda m, k: F.concat(F.get("between", k), mask(m)))
    replaced = F.when(F.size("found") > 0, F.concat(F.array_join(pieces, ""), F.element_at("between", -1))).otherwise(text)
    return (own.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
            .withColumn("between", F.when(F.size("found") > 0, between))
            .select(*[(replaced if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns if c != count_col],
                    F.size("found").cast("long").alias(count_col)))


def private_documents(spark: SparkSession, tables: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced.  Production runs pass a secret ``key``."""
    return with_surrogates(read(spark, tables, "documents").select("doc_id", "text"), key)
