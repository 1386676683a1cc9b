"""Column expressions that generate a keyed surrogate for an entity and format it to match a mention.

An entity is a ``kind`` and a canonical value shared by all of its spellings. Surrogates are also in canonical form,
and are derived from a SHA-256 hash of the secret key, the entity and the attempt number.
"""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    greatest,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    right,
    sequence,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from stocktake.llm.entities import KEY_PREFIXES, SCRIPTS, regex_alternation

# After this many collisions a format is considered exhausted, and its surrogates grow by one character per attempt.
FORMAT_PRESERVING_ATTEMPTS = 24

_NUMERIC_KINDS = ("card", "ssn", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "given_name", "surname")
# Replacement alphabet for each character class. Letters in other scripts fall back to Latin.
_ALPHABETS = {
    r"\p{N}": string.digits,
    **{
        rf"\p{{Is{script.name}}}": script.consonants + script.vowels
        for script in SCRIPTS
    },
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": string.ascii_lowercase,
}


def canonicalise(kind: Column, mention: Column) -> Column:
    """Normalize a mention: reduce numbers to their digits (the last ten for phones) and lowercase names and emails."""
    digits = regexp_replace(mention, r"\D", "")
    return (
        when(kind == "phone", right(digits, lit(10)))
        .when(kind.isin(*_NUMERIC_KINDS), digits)
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), lower(mention))
        .otherwise(mention)
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators, country code and case of ``mention``."""

    def replace_digit_from_right(char: Column, index: Column) -> Column:
        remaining_digits = regexp_count(substr(mention, index + 1), lit(r"\d"))
        should_replace = char.between("0", "9") & (
            remaining_digits <= length(surrogate)
        )
        return when(
            should_replace, substring(surrogate, -remaining_digits, 1)
        ).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        return when(_is_upper(substring(mention, index + 1, 1)), upper(char)).otherwise(
            char
        )

    extra_digits = left(
        surrogate, length(surrogate) - regexp_count(mention, lit(r"\d"))
    )
    return (
        when(
            kind.isin(*_NUMERIC_KINDS),
            concat(extra_digits, _map_chars(mention, replace_digit_from_right)),
        )
        .when(~kind.isin(*_CASE_INSENSITIVE_KINDS), surrogate)
        .when(mention == upper(mention), upper(surrogate))
        .when(kind == "email", _map_chars(surrogate, match_case))
        .otherwise(initcap(surrogate))
    )


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates deterministic surrogates from a secret ``key``."""

    key: str = field(repr=False)

    def seed(self, *parts: Column) -> Column:
        inner_hash = sha2(concat_ws("\n", lit(self._secret), *parts), 256)
        return sha2(concat(lit(self._secret), inner_hash), 256)

    def draw(
        self, kind: Column, value: Column, attempt: Column, seed: Column
    ) -> Column:
        """Generate a surrogate with the same kind, script and format as ``value``.

        ``seed`` is the result of :meth:`seed` for ``kind``, ``value`` and ``attempt``.
        """
        padding = repeat(
            when(kind == "surname", left(value, lit(1))).otherwise("0"),
            attempt - FORMAT_PRESERVING_ATTEMPTS,
        )
        padded_value = concat(padding, value)
        prefix = regexp_extract(value, f"^(?:{'|'.join(KEY_PREFIXES)})", 0)
        return (
            when(kind == "email", self._email(padded_value, seed))
            .when(kind == "given_name", self._given_names()[value])
            .when(kind == "surname", _generate_surname(padded_value, seed))
            .when(
                kind == "ip",
                concat(_scramble(padding, seed), _generate_ipv4_address(value, seed)),
            )
            .when(kind == "card", _generate_card_number(padded_value, seed))
            .otherwise(
                concat(
                    prefix,
                    _scramble(concat(padding, substr(value, length(prefix) + 1)), seed),
                )
            )
        )

    @property
    def _secret(self) -> str:
        return hashlib.sha256(self.key.encode()).hexdigest()

    def _email(self, address: Column, seed: Column) -> Column:
        """Generate a surrogate email, preserving the top-level domain and mapping each domain consistently."""
        domain = regexp_extract(address, r"@(.*)\.", 1)
        local_part = substring_index(address, "@", 1)
        tld = substring_index(address, ".", -1)
        return concat(
            _scramble(local_part, seed),
            lit("@"),
            _scramble(domain, self.seed(domain)),
            lit("."),
            tld,
        )

    def _given_names(self) -> Column:
        """Map each listed name to the next one of the same gender and script, in a key-dependent cyclic order."""

        def hash_name(name: str) -> bytes:
            return hashlib.sha256(f"{self._secret}{name}".encode()).digest()

        pairs = []
        for names in (
            names for script in SCRIPTS for names in (script.female, script.male)
        ):
            shuffled_names = sorted(names.lower().split(), key=hash_name)
            pairs.extend(zip(shuffled_names, shuffled_names[1:] + shuffled_names[:1]))
        return str_to_map(lit(",".join(map(":".join, pairs))))


def _seeded_int(seed: Column, index: Column, modulus: Column | int) -> Column:
    return (
        conv(left(sha2(concat(seed, index.cast("string")), 256), lit(8)), 16, 10).cast(
            "long"
        )
        % modulus
    )


def _pick_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return substring(
        alphabet, (_seeded_int(seed, index, length(alphabet)) + 1).cast("int"), 1
    )


def _is_upper(char: Column) -> Column:
    return char != lower(char)


def _map_chars(text: Column, replace_fn) -> Column:
    return array_join(transform(split(text, ""), replace_fn), "")


def _scramble(text: Column, seed: Column) -> Column:
    """Replace digits with digits and letters with letters of the same script and case. Hex strings stay valid hex."""
    is_hex = text.rlike(r"^(?=.{0,64}\d)\p{XDigit}{8}(?:\p{XDigit}{56}|\p{XDigit}*$)")

    def replace_char(char: Column, index: Column) -> Column:
        class_alphabets = (
            when(char.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        )
        punctuation = when(~text.rlike(r"[\p{L}\p{N}]"), "!#$%&*+-=?@^_~")
        new_char = _pick_char(
            coalesce(
                when(char.rlike("[a-fA-F]") & is_hex, "abcdef"),
                *class_alphabets,
                punctuation,
            ),
            seed,
            index,
        )
        return (
            when(char == "", char)
            .when(_is_upper(char), upper(new_char))
            .otherwise(coalesce(new_char, char))
        )

    return _map_chars(text, replace_char)


def _generate_surname(name: Column, seed: Column) -> Column:
    """Generate a pronounceable stem of at least four letters in the name's script, keeping its gendered suffix."""
    suffix_pattern = regex_alternation(" ".join(script.endings for script in SCRIPTS))
    suffix = regexp_extract(name, f"(?<=..){suffix_pattern}$", 0)

    def pick_letter(index: Column) -> Column:
        alphabets = [
            when(index % 2 == 1, script.consonants).otherwise(script.vowels)
            for script in SCRIPTS
        ]
        script_cases = (
            when(name.rlike(rf"^\p{{Is{script.name}}}"), alphabet)
            for script, alphabet in zip(SCRIPTS, alphabets)
        )
        return _pick_char(coalesce(*script_cases, alphabets[0]), seed, index)

    positions = sequence(lit(1), greatest(length(name) - length(suffix), lit(4)))
    return concat(array_join(transform(positions, pick_letter), ""), suffix)


def _generate_ipv4_address(address: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address with the same number of digits per octet as ``address``."""

    def generate_octet(octet: Column, index: Column) -> Column:
        min_value, n_values = (
            element_at(lit(by_length), length(octet))
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return min_value + _seeded_int(seed, index, n_values)

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a number on the same card network with a valid Luhn check digit."""
    payload = concat(left(number, lit(1)), _scramble(substr(number, lit(3)), seed))

    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_values = transform(split(reverse(payload), ""), to_luhn_value)
    luhn_sum = aggregate(luhn_values, lit(0), lambda acc, value: acc + value)
    return concat(payload, pmod(-luhn_sum, lit(10)).cast("string"))
