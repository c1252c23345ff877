"""Mine skill and requirement phrases from descriptions as candidates for new tag rules.

Skill extraction needs no predefined vocabulary. Postings with explicit skill lists are used to
learn cues: the bigrams that introduce a list of skills in each language. Anything that follows a
cue on any job board counts as a skill, even if it is never explicitly listed, as does a bullet that
names one. Requirements are sentences on any topic that recur across employers and ask something of
the applicant. Phrases are filtered by support, never by length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from jobsieve.functions.binding import bind
from jobsieve.functions.postings import NO_TAGS, extract_keyword_tags, parse_skill_set
from jobsieve.functions.text import name_key
from jobsieve.operators.skew import ensure_min_parallelism, lookup_join
from jobsieve.sources.scratch import materialize

# Minimum number of employers using a phrase, to exclude employer-specific boilerplate.
MIN_EMPLOYERS = 3
# Minimum share of all employers for a non-requirement sentence, such as a duty or a perk.
MIN_SHARE_OF_OTHER = 0.01
MIN_CUE_HITS = 3
MIN_CUE_PRECISION = 0.5

STOP_WORDS = {
    "en": "the and with for you we our of as is are on at",
    "pl": "i w z na do się dla oraz jako",
    "de": "und der die das mit für du wir bei als",
}

# Regexes for the wording that marks a requirement in each language.
REQUIREMENT_PATTERNS = {
    "en": r"requir\w+|expect\w*|must|should|need(?:s|ed)?|essential|mandatory|preferred|desirable"
    r"|a plus|an? (?:advantage|asset)|experience|knowledge|abilit\w+|able to|willing\w*"
    r"|you (?:have|hold|bring|possess)",
    "pl": r"wymag\w+|oczekuj\w+|musisz|konieczn\w+|niezbędn\w+|potrzeb\w+|mile widzian\w+|atut\w*"
    r"|doświadczeni\w+|znajomoś\w+|umiejętnoś\w+|gotowoś\w+|masz|posiadasz",
    "de": r"erforder\w+|erwart\w+|voraus\w*|musst?|müssen|brauch\w+|benötig\w+|notwendig|pflicht"
    r"|wünsch\w+|von vorteil|\w*erfahrung\w*|\w*kenntnis\w*|\w*bereitschaft"
    r"|hast|besitz\w+|verfüg(?:st|en)|bringst",
}

# Topics used to group requirements, each with a regex covering all three languages.
TOPIC_PATTERNS = {
    "higher education": r"education|degree|wykształceni\w*|studi(?:a|ów)|\w*studium|\w*abschluss",
    "years of experience": r"#\+? (?:years?|lata?|roku?|jahren?)",
    "english": r"english|angielsk\w*|englisch\w*",
    "german": r"german|niemieck\w*|deutsch(?:kenntnisse)?",
    "polish": r"polish|polski(?:ego)?|polnisch\w*",
    "independent work": r"independen\w+|samodzielnoś\w+|(?:eigen|selbst)ständig\w*",
    "student status": r"students?|student(?:ów|a|en)|studierende",
    "driving licence": r"driving licen[cs]e|prawo jazdy|führerschein",
}

_SENTENCE_END = r"[.!?;](?=\s|$|'|\p{Lu}\p{Ll})|[\n•]|\['|', '|'\]"
_PADDING = " \t\r-–*"
_ITEM_SEPARATOR = (
    r"\s*,\s*(?:(?:and|or)\s+)?|\s+(?:and|or|i|oraz|lub|und|oder|sowie)\s+"
)
_PREFIX = r"^(?:apache|microsoft|ms|google|amazon) (?=\S)|^py(?=\w{5})"
_SUFFIX = r" v?\d+(?:\.\d+)*$|(?<=\w)\.?js$"


def discover_keywords(positions: DataFrame) -> DataFrame:
    """Return one row per phrase, with the canonical ``keyword`` of its synonym group.

    ``kind`` is 'skill', 'requirement', or 'other' for a frequent non-requirement sentence.
    ``tagged_as`` is the tag that the current rules assign to the phrase, or null if none matches.
    """
    sentences = materialize(_split_sentences(positions))
    skills = materialize(_extract_sentence_skills(sentences))
    other_sentences = lookup_join(
        sentences, skills.select("sentence_id").distinct(), "sentence_id", "anti"
    )
    other_sentences = other_sentences.withColumn(
        "phrase", regexp_replace("sentence", "[0-9]+", "#")
    )
    skill_sentences = lookup_join(sentences, skills, "sentence_id", "inner")
    mentions = _as_mentions(skill_sentences, "skill").union(
        _as_mentions(other_sentences, "other")
    )
    mention_counts = materialize(
        mentions.distinct()
        .groupBy("phrase", "kind", "employer", "language", "category")
        .count()
    )
    phrases = mention_counts.groupBy("phrase", "kind").agg(
        F.sum("count").alias("postings"),
        count_distinct("employer").alias("employers"),
        array_join(sort_array(collect_set("language")), ",").alias("languages"),
    )
    top_categories = (
        mention_counts.groupBy("phrase", "category")
        .agg(F.sum("count").alias("postings"))
        .where("category <> ''")
        .groupBy("phrase")
        .agg(F.max(struct("postings", "category"))["category"].alias("home"))
    )
    frequent_phrases = phrases.where(col("employers") >= MIN_EMPLOYERS).join(
        top_categories, "phrase", "left"
    )
    is_requirement = col("phrase").rlike(
        _whole_word_pattern(
            "|".join([*REQUIREMENT_PATTERNS.values(), *TOPIC_PATTERNS.values()])
        )
    )
    kind = when((col("kind") == "other") & is_requirement, "requirement").otherwise(
        col("kind")
    )
    min_other_support = (
        MIN_SHARE_OF_OTHER * mention_counts.agg(count_distinct("employer")).scalar()
    )
    has_support = (col("kind") != "other") | (col("employers") >= min_other_support)
    return _group_synonyms(
        materialize(frequent_phrases.withColumn("kind", kind).where(has_support))
    ).select(
        "keyword",
        "phrase",
        "kind",
        "languages",
        "postings",
        "employers",
        "synonyms",
        nullif(extract_keyword_tags("phrase"), lit(NO_TAGS)).alias("tagged_as"),
    )


def _split_sentences(positions: DataFrame) -> DataFrame:
    postings = ensure_min_parallelism(positions.where("description <> ''")).select(
        "position_id",
        "description",
        name_key("company_name").alias("employer"),
        name_key("category").alias("category"),
        parse_skill_set("key_words").alias("listed"),
        _detect_language("description").alias("language"),
    )
    return (
        postings.withColumn("sentence", explode(split("description", _SENTENCE_END)))
        .where(col("sentence").rlike(r"\p{L}"))
        .withColumn("sentence", lower(btrim("sentence", lit(_PADDING))))
        .withColumn("sentence_id", xxhash64("sentence"))
        .drop("description")
    )


def _detect_language(text_col: str) -> Column:
    """Return the code of the language with the most distinct stop words in the text."""
    language_scores = []
    for code, stop_words in STOP_WORDS.items():
        match_count_sql = " + ".join(
            f"int(contains(padded, ' {word} '))" for word in stop_words.split()
        )
        language_scores.append(f"struct({match_count_sql} AS found, '{code}' AS code)")
    padded = concat(lit(" "), lower(text_col))
    return bind(padded, f"padded -> greatest({', '.join(language_scores)}).code")


def _extract_sentence_skills(sentences: DataFrame) -> DataFrame:
    """Extract each skill ``phrase`` that is listed after a cue or makes up a whole sentence."""
    parsed = sentences.withColumn("items", split("sentence", _ITEM_SEPARATOR))
    parsed = parsed.withColumn("head", split(col("items")[0], ":? "))
    distinct_sentences = materialize(
        parsed.select("sentence_id", "sentence", "items", "head").distinct()
    )

    bigrams_sql = "transform(slice(head, 3, size(head)), (word, at) -> xxhash64(head[at], head[at + 1]))"
    cue = posexplode(expr(bigrams_sql)).alias("at", "cue")
    cue_offsets_sql = """transform(
        filter(listed, skill -> endswith(items[0], concat(' ', skill))),
        skill -> size(head) - size(split(skill, ' ')) - 2) AS before_listed"""
    cues = (
        parsed.where("size(listed) > 0")
        .selectExpr("head", cue_offsets_sql)
        .select("before_listed", cue)
        .groupBy("cue")
        .agg(
            expr("count_if(array_contains(before_listed, at)) hits"),
            count("*").alias("uses"),
        )
        .where(f"hits >= {MIN_CUE_HITS} AND hits >= {MIN_CUE_PRECISION} * uses")
    )
    cue_matches = lookup_join(
        distinct_sentences.select("sentence_id", cue),
        materialize(cues),
        "cue",
        "left_semi",
    )
    first_item_sql = "array_join(slice(head, at + 3, size(head)), ' ')"
    enumerated_skills = materialize(
        distinct_sentences.join(cue_matches.hint("merge"), "sentence_id")
        .selectExpr(
            "sentence_id",
            f"explode(array_prepend(slice(items, 2, size(items)), {first_item_sql})) phrase",
        )
        .where("phrase <> ''")
    )

    known_skills = (
        enumerated_skills.select("phrase")
        .union(sentences.select(explode("listed")))
        .distinct()
    )
    whole_sentences = distinct_sentences.selectExpr("sentence_id", "sentence AS phrase")
    return enumerated_skills.unionByName(
        whole_sentences.join(known_skills, "phrase", "left_semi")
    )


def _as_mentions(df: DataFrame, kind: str) -> DataFrame:
    columns = ("position_id", "employer", "language", "category", "phrase")
    return df.select(*columns, lit(kind).alias("kind"))


def _group_synonyms(phrases: DataFrame) -> DataFrame:
    """Group phrases by topic or normalized spelling, and acronyms with their expansions.

    An acronym maps to the most frequent phrase with those initials and the same top category.
    """
    keyed = phrases.withColumn("topic", _match_topic(col("phrase")))
    keyed = keyed.withColumn(
        "sense", coalesce("topic", _normalize_spelling(col("phrase")))
    )
    expansions = (
        keyed.where("kind = 'skill' AND contains(phrase, ' ')")
        .groupBy(regexp_replace("phrase", r"(\S)\S* ?", "$1").alias("phrase"), "home")
        .agg(F.max(struct("postings", "sense"))["sense"].alias("spelt_out"))
    )
    resolved = keyed.join(expansions, ["phrase", "home"], "left")
    resolved = resolved.withColumn("sense", coalesce("spelt_out", "sense"))
    top_phrase = min_by("phrase", struct(-col("postings"), "phrase"))
    groups = resolved.groupBy("sense").agg(
        coalesce(F.max("topic"), top_phrase).alias("keyword"),
        (count("*") - 1).alias("synonyms"),
    )
    return lookup_join(resolved, groups, "sense")


def _match_topic(phrase: Column) -> Column:
    return coalesce(
        *(
            when(phrase.rlike(_whole_word_pattern(TOPIC_PATTERNS[t])), t)
            for t in TOPIC_PATTERNS
        )
    )


def _normalize_spelling(phrase: Column) -> Column:
    """Strip prefixes, versions and punctuation; collapse double letters after four characters."""
    without_affixes = regexp_replace(phrase, f"{_PREFIX}|{_SUFFIX}", "")
    without_punctuation = regexp_replace(without_affixes, r"(?U)[^\w+#]", "")
    return regexp_replace(without_punctuation, r"(?<=.{4})(\p{L})\1", "$1")


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?U)(?<!\w)(?:{pattern})(?!\w)"
