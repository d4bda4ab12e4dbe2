"""Pseudonymize personal data (PII) with synthetic values of the same kind, using only Spark built-in functions.

Mentions across all documents are deduplicated into entities. Each entity gets a surrogate generated from a keyed hash,
with retries if it collides with a real value in the corpus or another entity's surrogate. The surrogates are then
written back in each mention's original format. Documents without PII are never shuffled.
"""

import hashlib
import hmac
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_if,
    desc,
    get,
    inline,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm.columns import (
    characters,
    find_all,
    let,
    quoted_col,
    prefix_sums,
    with_struct_fields,
    temp_column_name,
)
from cartlake.llm.personal_data import (
    GIVEN_NAMES,
    has_mention,
    classify_mention,
    luhn_digit,
    mention_pattern,
    name_words,
)
from cartlake.sources.scratch import materialize, materialize_with_metrics

# (pattern, replacement alphabet) pairs, chosen to preserve the script and the vowel/consonant structure.
_DIGITS = (r"\p{N}", "0123456789")
_ALPHABETS = (
    _DIGITS,
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלסקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴林山田中"),
    (r"[\p{IsHiragana}\p{IsKatakana}]", "あかさたなはまやらきしみ"),
    (r"\p{IsHangul}", "김이박최정강조윤민서지수"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
_HEX_ALPHABETS = (_DIGITS, ("[a-f]", "abcdef"))

# Suffixes that indicate the gender of a name not in GIVEN_NAMES. Preserved if at least two letters precede them.
_GENDER_ENDING = (
    "(?<=..)(?:ова|ева|ина|ская|ский|ов|ев|ин|ος|ης|ας|ου|ska|ski|[aoаяαη])$"
)
_COUNTRY_CODE = r"^\+(?:[0-9]{1,3}(?![0-9])|[17]|[0-9]{2})"

# After this many attempts the format's value space is considered exhausted, and each retry adds one character.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_personal_data(
    docs: DataFrame,
    key: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    kinds_column: str = "replaced",
) -> DataFrame:
    """Replace the PII in each document's text with surrogates and list the replaced kinds in `kinds_column`.

    Across the corpus, equal values (ignoring case and separators) get the same surrogate and distinct values get
    distinct ones. No surrogate equals a real value in the corpus, except that known given names are permuted within
    their gender and script. Once a person's name is detected in a text, every occurrence of its words in that text
    is replaced. Card numbers and IBANs get valid check digits, and phone numbers keep their country code.

    The result is deterministic for a given `key` and corpus. Anyone with the key or access to the job's query plans
    can verify guesses of the original values.

    Texts without PII, including null and empty ones, are returned unchanged. Long texts are searched in full.
    Ids are only used to spread identical texts across tasks and may be null or non-unique. Duplicate rows are preserved.
    """
    text = quoted_col(text_column).cast("string")
    row_key = struct(
        xxhash64(quoted_col(id_column)).alias("id"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    pii_docs = materialize(docs.filter(has_mention(text)))
    mentions = materialize(
        _extract_mentions(pii_docs.select(row_key.alias("row"), text.alias("text")))
    )
    surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), key)
    replacement = concat(
        "prefix", coalesce(_apply_mention_format(col("surrogate"), col("body")), "body")
    )
    sorted_edits = sort_array(
        collect_set(struct("place", "kind", replacement.alias("replacement")))
    )
    mentions_by_row = mentions.join(surrogates, ["kind", "value"], "left").groupBy(
        "row"
    )
    edits_column = temp_column_name()
    edits = mentions_by_row.agg(
        F.max("names").alias("names"), sorted_edits.alias("edits")
    ).select(struct("*").alias(edits_column))
    row_edits = col(edits_column)
    segments = split(text, mention_pattern(row_edits.names))
    rewritten_text = array_join(
        zip_with(
            segments,
            row_edits.edits.replacement,
            lambda segment, repl: concat_ws("", segment, repl),
        ),
        "",
    )
    column_updates = {
        text_column: coalesce(rewritten_text, text),
        kinds_column: array_compact(row_edits.edits.kind),
    }
    updated_docs = (
        pii_docs.join(materialize(edits), row_key == row_edits.row, "left")
        .withColumns(column_updates)
        .drop(edits_column)
    )
    return updated_docs.union(
        docs.filter(~has_mention(text)).withColumn(kinds_column, array())
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that collides with no other entity's surrogate or value.

    Values must be lowercase, with separators stripped from numbers. If several entities generate the same unused
    surrogate, it is assigned to the one with the smallest value.
    """
    mapped_name = when(
        col("kind") == "name", try_element_at(_build_given_name_map(key), col("value"))
    )
    assignments = (
        entities.select("kind", "value").distinct().withColumn("surrogate", mapped_name)
    )
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    collision_window = Window.partitionBy("kind", "claimed").orderBy(
        desc("settled"), "value"
    )
    for attempt in count():
        seed = sha2(concat_ws(":", key_digest, "kind", "value", lit(attempt)), 256)
        candidate = let(
            seed,
            lambda bound_seed: _draw(
                col("kind"),
                col("value"),
                bound_seed,
                attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1,
            ),
        )
        surrogate_claim = _claim_struct(
            coalesce("surrogate", candidate), col("surrogate").isNotNull(), real=False
        )
        claims = assignments.select(
            "kind",
            "value",
            inline(
                array(
                    surrogate_claim, _claim_struct(col("value"), lit(True), real=True)
                )
            ),
        )
        accepted_surrogate = when(
            col("settled") | (row_number().over(collision_window) == 1), col("claimed")
        )
        next_assignments = (
            claims.withColumn("surrogate", accepted_surrogate)
            .filter(~col("real"))
            .select("kind", "value", "surrogate")
        )
        assignments, metrics = materialize_with_metrics(
            next_assignments, waiting=count_if(col("surrogate").isNull())
        )
        if not metrics["waiting"]:
            return assignments


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention with its index (`place`), `prefix` to preserve, `body` to replace and entity."""
    text = col("text")
    mention = col("mention")
    kind = col("kind")
    texts = with_struct_fields(texts, struct(name_words(text).alias("names")))
    mentions = texts.select(
        "row",
        "names",
        posexplode(find_all(text, mention_pattern(col("names")))).alias(
            "place", "mention"
        ),
    )
    prefix = when(kind == "phone", regexp_extract(mention, _COUNTRY_CODE, 0)).otherwise(
        ""
    )
    body = substr(mention, length(prefix) + 1)
    value = lower(
        when(kind.isin("iban", "card", "ssn", "phone"), _alphanumeric(body)).otherwise(
            body
        )
    )
    return mentions.withColumn("kind", classify_mention(mention)).select(
        "row",
        "place",
        when(col("place") == 0, col("names")).alias("names"),
        prefix.alias("prefix"),
        body.alias("body"),
        "kind",
        value.alias("value"),
    )


def _claim_struct(claimed_value: Column, is_assigned: Column, real: bool) -> Column:
    return struct(
        claimed_value.alias("claimed"),
        is_assigned.alias("settled"),
        lit(real).alias("real"),
    )


def _build_given_name_map(key: str) -> Column:
    """Map each known given name to the next of the same gender and script, in a cyclic order derived from `key`."""
    pairs = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{next_name}"
            for name, next_name in zip(permuted, permuted[1:] + permuted[:1])
        ]
    return str_to_map(lit(",".join(pairs)))


def _draw(kind: Column, value: Column, seed: Column, extra_length: int) -> Column:
    """Generate a synthetic value in the format of `value`, appending `extra_length` characters if it is positive."""

    def scramble_before(suffix_pattern: str) -> Column:
        return concat(
            _scramble(regexp_replace(value, suffix_pattern, ""), seed),
            regexp_extract(value, suffix_pattern, 0),
        )

    def scramble_from(position: int) -> Column:
        return _scramble(substr(value, lit(position)), seed)

    first_digit = when(value.startswith("0"), "0").otherwise(
        _pick_character("2345678", seed, lit(-1))
    )
    candidates_by_kind = {
        "email": scramble_before(r"\.[^.]+$"),
        "iban": let(
            scramble_from(5),
            lambda account: _with_iban_check(value.substr(1, 2), account),
        ),
        "card": let(
            concat(value.substr(1, 1), scramble_from(3)),
            lambda number: concat(number, luhn_digit(number)),
        ),
        "ssn": concat(first_digit, scramble_from(2)),
        "phone": concat(first_digit, scramble_from(2)),
        "ipv4": array_join(
            transform(
                split(value, r"\."),
                lambda octet, index: _random_octet(octet, seed, index),
            ),
            ".",
        ),
        "ipv6": _scramble(value, seed, _HEX_ALPHABETS),
    }
    surrogate = coalesce(
        *(
            when(kind == name, candidate)
            for name, candidate in candidates_by_kind.items()
        ),
        scramble_before(_GENDER_ENDING),
    )
    if extra_length <= 0:
        return surrogate
    return concat(
        surrogate, _scramble(repeat(value.substr(-1, 1), extra_length), reverse(seed))
    )


def _pick_character(alphabet: str, seed: Column, index: Column) -> Column:
    return substr(
        lit(alphabet),
        pmod(xxhash64(seed, index), len(alphabet)).cast("int") + 1,
        lit(1),
    )


def _scramble(
    value: Column, seed: Column, alphabets: Sequence[tuple[str, str]] = _ALPHABETS
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        return coalesce(
            *(
                when(character.rlike(pattern), _pick_character(alphabet, seed, index))
                for pattern, alphabet in alphabets
            ),
            character,
        )

    return array_join(transform(characters(value), replace_character), "")


def _random_octet(octet: Column, seed: Column, index: Column) -> Column:
    """Generate a number from 1 to 223 with the same number of digits as `octet`."""
    min_value = lit([1, 10, 100])[length(octet) - 1]
    range_size = lit([9, 90, 124])[length(octet) - 1]
    return (min_value + pmod(xxhash64(seed, index), range_size)).cast("string")


def _with_iban_check(country: Column, account: Column) -> Column:
    """Build an IBAN whose check digits make it 1 modulo 97, read with the account first and letters as 10 to 35."""
    symbols = transform(
        characters(concat(account, country, lit("00"))),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        symbols,
        lit(0),
        lambda acc, symbol: (acc * when(symbol > 9, 100).otherwise(10) + symbol) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _alphanumeric(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def _apply_mention_format(surrogate: Column, mention: Column) -> Column:
    """Format the letters and digits of `surrogate` with the separators and casing of `mention`."""

    def fill_template(chars: Column, template: Column) -> Column:
        def format_character(character: Column, position: Column) -> Column:
            new_char = coalesce(get(chars, position - 1), lit(""))
            return (
                when(character.rlike(r"\p{Lu}"), upper(new_char))
                .when(is_alphanumeric(character), new_char)
                .otherwise(character)
            )

        positions = prefix_sums(
            transform(
                template, lambda character: is_alphanumeric(character).cast("int")
            )
        )
        extra_chars = F.slice(chars, length(_alphanumeric(mention)) + 1, size(chars))
        return array_join(
            concat(zip_with(template, positions, format_character), extra_chars), ""
        )

    def is_alphanumeric(character: Column) -> Column:
        return character.rlike(r"[\p{L}\p{N}]")

    return let(
        characters(_alphanumeric(surrogate)),
        lambda chars: let(
            characters(mention), lambda template: fill_template(chars, template)
        ),
    )
