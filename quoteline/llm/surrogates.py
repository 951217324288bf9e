"""Replacement of personal data and secrets by surrogates.

Each entity found in a text is replaced by an invented one of the same kind, shape and
script, and names also by gender. Surrogates are derived from a secret key and the
entity, so an entity has the same one wherever it occurs. Names are found by a title before
them, and then replaced in the whole text, also where they stand alone. Before they are used they are
checked against each other and against all entities found: two entities never share a
surrogate, and no surrogate is somebody's real value.

Names that nowhere in a text follow a title are not found, nor are names in small letters. Nine digits in
groups of three could be an amount or a phone number, and stay unless they start with 0 or "+".
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.llm.stored import stored
from quoteline.session import checkpoint_dir
from quoteline.sources.folder import read_table

KEY_SETTING = "spark.quoteline.surrogateKey"

#: Titles that stand before a name, by the gender they tell.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "госпожа", "г-жа", "κυρία"),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "г-н", "κύριος"),
    "open": ("Dr", "Prof"),
}
#: In full capitals or small letters, these are common words or units as well.
_ONLY_AS_WRITTEN = ("Ms", "Miss", "Sr", "Sra")
#: What may stand between the digits of a phone number, and what may not follow it.
_GAP = r"(?:\) ?[./-]? ?| ?\(| ?[./\u2011\u2013-] ?|[ \u00A0\u202F])"
_END = r"(?![./-]?\d)"
#: Numbers written like phone numbers: dates, spans of years, decimal fractions, amounts in groups of three digits, and book numbers.
_YEAR, _DAY = r"(?:19|20)\d\d", r"(?:0?[1-9]|[12]\d|3[01])"
_AMOUNT = r"[1-9]\d{0,2}(?:[ \u00A0\u202F.,'\u2019]\d{3}){2,6}"
_BOOK = r"(?:97[89](?:[ -]?\d){10}|\d{1,5}[ -]\d{1,7}[ -]\d{1,7}[ -][\dX])"
_NO_PHONE = rf"(?:{_YEAR}[./-]{_DAY}[./-]{_DAY}|{_DAY}[./-]{_DAY}[./-]{_YEAR}|{_YEAR} ?[/\u2013-] ?{_YEAR}|(?:0|[1-9]\d{{0,2}}|(?<=\d:)0\d)\.\d{{5,}}|{_AMOUNT}|{_BOOK}){_END}"
#: Phone numbers have 7 to 15 digits. Without "+", only the first group, or one after a bracket, may be a single
#: digit, and digits in one piece are a phone number if they start with 0 or are ten as in North America, but no round amount.
_NORTH_AMERICAN = r"(?:\+?1[ .-]?(?:\(\d{3}\)|\d{3})|\([2-9]\d\d\)|[2-9]\d\d(?!\d{2}0{5}))[ .-]?\d{3}[ .-]?\d{4}"
_INTERNATIONAL = rf"\+\(?\d(?:{_GAP}?\d){{6,14}}"
_LOCAL = rf"(?<!\d[./-])(?!{_NO_PHONE}|[1-9]\d{{6,}})(?:\((?=\d{{1,5}}\)))?\d(?:(?:\) ?(?=\d)|{_GAP}(?=\d\d))?\d){{6,14}}"
#: Card numbers have 13 to 19 digits; times in thousandths or millionths of a second since 1970 have 13 or 16.
_NO_CARD = rf"(?!(?:{_AMOUNT}|{_BOOK}|1\d{{12}}|1\d{{15}}){_END})"
#: What makes four numbers with dots a version or a section, and no address.
_NUMBERED = r"(?<!(?i:version|release|section|chapter|build|ver\.?|v\.?) ?)"


def _spellings(titles: tuple[str, ...]) -> list[str]:
    return sorted({s for t in titles for s in ((t,) if t in _ONLY_AS_WRITTEN else (t, t.upper(), t.lower()))}, reverse=True)


#: Titles before a name, and a name with the initials and small words before it: "J. R. O'Brien-Smith", "van der Berg".
#: All repeats have a bound, as long ones would overflow the stack of the pattern matcher.
_TITLE = "(?:" + "|".join(t for group in TITLES.values() for t in _spellings(group)) + ")"
_TITLES = rf"(?:{_TITLE}\.? ){{1,4}}+"
_SMALL = r"(?:(?:af|al|av|bin|da|das|de|del|della|den|der|di|do|dos|du|el|la|le|ten|ter|van|von|zu|zum|zur)[ -]|d['\u2019])"
_PART = r"(?:\p{Lu}['\u2019])?\p{Lu}[\p{L}\p{M}]+"
_NAME = rf"(?:\p{{Lu}}(?:\. ?| )){{0,8}}{_SMALL}{{0,4}}(?!{_TITLE}(?!\p{{L}})){_PART}(?:['\u2019\u2010\u2011-]{_PART}){{0,6}}"
#: Patterns by kind; where two fit at one place, the first is taken.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){1,127}",
    "secret": r"(?<![\p{L}\p{N}_])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|(?:sk|pk|ghp|gho|ghs|xoxb|xoxp)[-_][A-Za-z0-9_-]{16,}|(?=[a-f]*[0-9])[0-9a-f]{32,})(?![\p{L}\p{N}_])",
    "iban": r"(?=[A-Z])(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "address": rf"(?=\d)(?<![\d.]){_NUMBERED}\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\d)",
    "number": rf"(?=\d)(?<![\p{{L}}\d]){_NO_CARD}(?:\d{{3}}-\d{{2}}-\d{{4}}|\d{{4}}(?:[ \u00A0-]\d{{4}}){{3}}(?:[ \u00A0-]\d{{3}})?|\d{{4}}[ \u00A0-]\d{{6}}[ \u00A0-]\d{{4,5}}|\d{{13,19}})(?!\d)",
    "phone": rf"(?=[\d(+])(?<![\p{{L}}\d+])(?:{_NORTH_AMERICAN}|{_INTERNATIONAL}|{_LOCAL}){_END}",
    "digits": rf"(?=\d)(?<![\p{{L}}\d]){_NO_CARD}\d(?:[ -]?\d){{12,18}}(?!\d)",
    "name": rf"(?=[{''.join(sorted({t[0] for group in TITLES.values() for t in _spellings(group)}))}])(?<!\p{{L}}){_TITLES}{_NAME}(?: {_NAME})?",
}
ANY_ENTITY = "|".join(PATTERNS.values())
#: Kinds of the parts of a name.
NAME_KINDS = ("female", "male", "open", "surname")
#: Every entity but a name has one of these.
HINT = "[0-9@]"

#: Letters that replace letters of their own kind, and syllables and endings of invented names.
ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзиклмнопрстуфхцчш", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
SYLLABLES = {
    "latin": ("ba be bo da de do fa fe ga ha ja ka ke ki la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se ta te ti to va vi ze", "n", "na", "sen"),
    "cyrillic": ("ба бе бо ва ве да де до за ка ки ла ле ли ло ма ме ми на не ни но па ра ре ро са се та те ти то", "н", "на", "енко"),
    "greek": ("βα γα δα δη ζω θα κα κο λα λε λη λυ μα με μη μι να νε νι νο πα πε ρα ρο σα σο τα τε τι φι", "ς", "να", "ίδης"),
}


def _draw(salt: Column, place: Column | int, choices: int) -> Column:
    """A number from 1 to ``choices`` that the keyed hash ``salt`` gives for a place."""
    return (F.pmod(F.xxhash64(salt, place if isinstance(place, Column) else F.lit(place)), F.lit(choices)) + 1).cast("int")


def _reshaped(value: Column, salt: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """``value`` with every letter and digit replaced by one of its own alphabet; other characters stay."""

    def other(char: Column, place: Column) -> Column:
        return F.coalesce(*[F.when(F.instr(F.lit(a), char) > 0, F.substring(F.lit(a), _draw(salt, place, len(a)), F.lit(1))) for a in alphabets], char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _after(value: Column, prefix: str, salt: Column, *alphabets: tuple[str, ...]) -> Column:
    """``value`` reshaped behind what ``prefix`` matches at its start."""
    return F.concat(F.regexp_extract(value, f"^(?:{prefix})", 0), _reshaped(F.regexp_replace(value, f"^(?:{prefix})", ""), salt, *alphabets))


def _invented_name(part: Column, value: Column, salt: Column, attempt: Column) -> Column:
    """A name in the script of ``value``, with the ending of its ``part``: male, female, open (a given name) or surname."""

    def spelled(script: str) -> Column:
        syllables, male, female, family = SYLLABLES[script]
        known = F.split(F.lit(syllables), " ")
        count = 3 + attempt
        body = F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(known, _draw(salt, i, len(syllables.split())))), "")
        ending = F.when(part == "male", male).when(part == "female", female).when(part == "surname", family).otherwise("")
        name = F.initcap(F.concat(body, ending))
        return F.when(value == F.upper(value), F.upper(name)).otherwise(name)

    return (
        F.when(value.rlike(r"\p{IsCyrillic}"), spelled("cyrillic"))
        .when(value.rlike(r"\p{IsGreek}"), spelled("greek"))
        .otherwise(spelled("latin"))
    )


def surrogate_for(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate that ``key`` gives an entity at its ``attempt``-th try (from 0)."""
    salt = F.sha2(F.concat_ws("\x00", F.lit(key), kind, value, attempt.cast("string")), 256)
    # Where a shape has few members, later tries grow longer and so end.
    longer = F.when(attempt > 3, attempt.cast("string")).otherwise("")
    octets = F.array_join(F.array(*[(_draw(salt, i, 223)).cast("string") for i in range(4)]), ".")
    host = F.concat(_reshaped(F.regexp_extract(value, r"@([^.]+)", 1), F.sha2(salt, 256)), F.lit(".example."), F.element_at(F.split(F.lit("com net org"), " "), _draw(salt, -1, 3)))
    return (
        F.when(kind == "email", F.concat(_reshaped(F.regexp_extract(value, r"^[^@]+", 0), salt), longer, F.lit("@"), host))
        .when(kind == "address", octets)
        .when(kind == "phone", F.concat(_after(value, r"\+\d{1,3}(?=[ .(-])", salt, ("01", "23456789")), longer))
        .when((kind == "secret") & value.rlike("^[0-9a-f]+$"), _reshaped(value, salt, ("0123456789", "abcdef")))
        .when(kind == "secret", _after(value, "AKIA|ASIA|[a-z]+[-_]", salt))
        .when(kind == "iban", F.concat(_after(value, "[A-Z]{2}", salt), longer))
        .when(kind.isin("number", "digits"), F.concat(_reshaped(value, salt), longer))
        .when(kind == "initial", _reshaped(value, salt))
        .otherwise(_invented_name(kind, value, salt, attempt))
    )


def _name_parts(name: Column, kind: Column) -> Column:
    """The words of ``name`` and what stands between them; initials and small words are not of ``kind``."""
    pieces = F.regexp_extract_all(name, F.lit(r"\p{Lu}['\u2019]|[\p{L}\p{M}]+|[^\p{L}\p{M}]+"), F.lit(0))
    kind_of = lambda v: F.when(v.rlike(r"^\p{Lu}$"), "initial").when(v.rlike(r"^\p{Lu}[\p{L}\p{M}]+$"), kind)
    return F.transform(pieces, lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value")))


def entity_parts(entity: Column) -> Column:
    """An entity as an array of (kind, value) that spell it: itself, or the parts of a name, of which some have no kind."""
    kind = reduce(lambda so_far, k: so_far.when(entity.rlike(f"^(?:{PATTERNS[k]})$"), k), list(PATTERNS)[1:-1], F.when(entity.rlike(f"^(?:{PATTERNS['email']})$"), "email"))
    part = lambda k, v: F.struct(k.alias("kind"), v.alias("value"))
    titles = F.regexp_extract(entity, f"^{_TITLES}", 0)
    has = lambda gender: titles.rlike(rf"(?<!\p{{L}})(?:{'|'.join(_spellings(TITLES[gender]))})(?!\p{{L}})")
    gender = F.when(has("female"), "female").when(has("male"), "male").otherwise("open")
    name = F.regexp_replace(entity, f"^{_TITLES}", "")
    given, family = F.regexp_extract(name, "^(?:.* )?", 0), F.regexp_extract(name, "[^ ]+$", 0)
    return F.when(kind.isNotNull(), F.array(part(kind, entity))).otherwise(
        F.concat(F.array(part(F.lit(None).cast("string"), titles)), _name_parts(given, gender), _name_parts(family, F.lit("surname")))
    )


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """Give the distinct ``parts`` (kind, value) surrogates that are all different and none of the values.

    Parts whose surrogate is taken try again, until each has its own.
    """
    taken, done, attempt = parts.select(F.col("value").alias("surrogate")).distinct(), None, 0
    waiting = parts
    while True:
        tried = waiting.withColumn("surrogate", surrogate_for(F.col("kind"), F.col("value"), F.lit(attempt), key)).checkpoint()
        free = tried.join(taken, "surrogate", "left_anti")
        won = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("part")).select("part.*", "surrogate").checkpoint()
        done = won if done is None else done.unionAll(won)
        waiting = tried.join(won, ["kind", "value"], "left_anti").select("kind", "value").checkpoint()
        if waiting.isEmpty():
            return done
        taken, attempt = taken.unionAll(won.select("surrogate")), attempt + 1


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the entities in ``text`` replaced by surrogates; texts without any stay as they are.

    Every text is searched once, and stored with what was found in it. Only texts that hold
    entities are joined, by the set of entities that they hold.
    """
    checkpoint_dir(docs.sparkSession)
    # Most texts have no digit and no "@", and are only searched for names.
    found = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0))
    )
    # In one column, the documents' own cannot clash with those added here.
    searched = stored(docs.select(F.struct(docs.columns).alias("_row"), found.alias("_found")), "entities")
    has = F.coalesce(F.size("_found") > 0, F.lit(False))
    with_entities = searched.where(has).withColumn("_set", F.array_sort(F.array_distinct("_found")))
    sets = with_entities.select("_set").distinct().checkpoint()
    entities = sets.select(F.explode("_set").alias("entity")).distinct()
    parts = entities.select("entity", F.posexplode(entity_parts(F.col("entity"))).alias("place", "part")).select("entity", "place", "part.*").checkpoint()
    # There are too few initials for each to have its own surrogate.
    surrogates = assign_surrogates(parts.where("kind != 'initial'").select("kind", "value").distinct(), key)
    initial = F.when(F.col("kind") == "initial", surrogate_for(F.col("kind"), F.col("value"), F.lit(0), key))
    words = parts.join(surrogates, ["kind", "value"], "left").withColumn("word", F.coalesce("surrogate", initial, "value"))
    # Surnames come first, as a word that is also a given name is more often the surname when it stands alone.
    name = F.when(F.col("kind").isin(*NAME_KINDS), F.struct("value", (F.col("kind") != "surname").alias("given"), "kind", "word"))
    spelled = words.groupBy("entity").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("w"), F.collect_set(name).alias("names")).select(
        "entity", F.array_join("w.word", "").alias("surrogate"), "names"
    )
    known = sets.select("_set", F.explode("_set").alias("entity")).join(spelled, "entity").groupBy("_set").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_entities"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("_names"),
    )
    first = F.filter("_names", lambda n, i: (i == 0) | (F.get("_names", i - 1)["value"] != n["value"]))
    alone = F.transform(first, lambda n: F.struct(n["value"].alias("entity"), n["word"].alias("surrogate")))
    known = known.select("_set", F.map_concat("_entities", F.map_from_entries(alone)).alias("_known"), F.array_join(F.array_distinct("_names.value"), "|").alias("_alone"))
    # The names found in a text are also replaced where they stand there without a title.
    pattern = F.when(F.col("_alone") == "", ANY_ENTITY).otherwise(
        F.concat(F.lit(ANY_ENTITY + r"|(?<![\p{L}\p{M}])(?:"), "_alone", F.lit(r")(?![\p{L}\p{M}])"))
    )
    whole = F.col("_row")[text]
    found = F.when(F.col("_alone") == "", F.col("_found")).otherwise(F.regexp_extract_all(whole, pattern, F.lit(0)))
    surrogate = F.transform(found, lambda e: F.col("_known")[e])
    replaced = F.array_join(F.zip_with(F.split(whole, pattern, -1), surrogate, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = with_entities.join(known, "_set").select([(replaced if c == text else F.col("_row")[c]).alias(c) for c in docs.columns])
    return searched.where(~has).select("_row.*").unionAll(changed)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are derived from: the session's setting KEY_SETTING, else a new random one.

    With a setting, an entity has the same surrogate in every run. Without it, nobody can retrace one.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced, by the session's key (see ``surrogate_key``)."""
    replaced = replace_entities(read_table(spark, tables_dir, "documents"), surrogate_key(spark))
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))
