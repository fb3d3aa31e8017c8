"""Reference SQL definitions of job results, in the DuckDB dialect.

Each definition is stored next to its job as ``<name>.sql``. It favors readability over
scalability, so it serves as documentation and as an independent check on small datasets.
Definitions query the raw tables by name and may use the views in ``common_views.sql``.
"""

import re
from importlib.resources import files

# Expansion of the ``hex_number(column)`` macro: the exact integer value of a hex quantity, topic or data word.
_HEX_NUMBER = r"""CASE WHEN length(\1) > 2 THEN list_sum([
    (('0x' || substr(lpad(right(substr(\1, 3), 64), 64, '0'), 8 * piece + 1, 8))::UBIGINT
     * pow(2, 224 - 32 * piece))::BIGNUM FOR piece IN range(8)]) END"""


def with_common_views(query: str) -> str:
    """Build a self-contained statement by prepending the common views and expanding ``hex_number``."""
    views_sql = files("hexloom").joinpath("common_views.sql").read_text()
    return re.sub(
        r"hex_number\(([\w.\[\]]+)\)",
        _HEX_NUMBER,
        f"{views_sql}\nSELECT * FROM (\n{query}\n)",
    )


def load_definition(path: str) -> str:
    """The statement of a definition such as ``tokens/token_balances``."""
    return with_common_views(files("hexloom").joinpath(f"{path}.sql").read_text())
