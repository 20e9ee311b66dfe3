"""Parse policy numbers: two-letter state, two-letter product, serial digits and ``-n`` for the n-th renewal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_SUFFIX_PATTERN = r"-[0-9]+\z"
_RENEWAL_SUFFIX_PATTERN = r"-([0-9]{1,9})\z"


def policy_state(policy_number: Column | str = "policy_number") -> Column:
    return F.substring(policy_number, 1, 2).alias("policy_state")


def product_prefix(policy_number: Column | str) -> Column:
    """Return the four-character state and product prefix."""
    return F.substring(policy_number, 1, 4)


def serial_part(policy_number: Column | str) -> Column:
    """Return everything after the ``product_prefix``."""
    return F.substr(policy_number, F.lit(5))


def split_at_first_digit(policy_number: Column | str) -> tuple[Column, Column]:
    """Split a policy number into a variable-length prefix and a serial. Both are null if it contains no digit."""
    position = F.nullifzero(F.regexp_instr(policy_number, F.lit("[0-9]")))
    return F.left(policy_number, position - 1), F.substr(policy_number, position)


def billing_number(policy_number: Column | str) -> Column:
    """Strip a trailing hyphen and digits to get the policy number used by billing."""
    return F.regexp_replace(policy_number, _NUMERIC_SUFFIX_PATTERN, "")


def split_renewal_suffix(policy_number: Column | str) -> tuple[Column, Column]:
    """Split a policy number into its base number and renewal count. The count is 0 if there is no suffix."""
    renewal_count = F.regexp_extract(
        policy_number, _RENEWAL_SUFFIX_PATTERN, 1
    ).try_cast("int")
    return F.regexp_replace(policy_number, _RENEWAL_SUFFIX_PATTERN, ""), F.zeroifnull(
        renewal_count
    )


def next_renewal_number(policy_number: Column | str) -> Column:
    """Return the policy number of the next renewal term."""
    base_number, renewal_count = split_renewal_suffix(policy_number)
    return F.concat(base_number, F.lit("-"), (renewal_count + 1).cast("string"))
