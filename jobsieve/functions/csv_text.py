"""Parse CSV stored in a string column into records and fields.

Spark's CSV reader cannot number records or identify the file with an unclosed quote. Both are
needed to report why a sheet was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from jobsieve.functions.binding import ColumnOrName, bind

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)*+)(?:\r?\n|\z)'


def records(csv: ColumnOrName) -> Column:
    """Split CSV on unquoted line breaks. An unclosed quote consumes the rest of the input."""
    return regexp_extract_all(csv, lit(_RECORD_PATTERN), 1)


def fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields, converting empty fields to null.

    Return null if the record has an unclosed quote.
    """
    return bind(
        record,
        """record -> if(
            regexp_count(record, '"') % 2 = 0,
            transform(
                regexp_extract_all(concat(record, ','), '((?:[^",]++|"[^"]*+")*+),'),
                field -> CASE
                    WHEN field IN ('', '""') THEN NULL
                    WHEN NOT contains(field, '"') THEN field
                    ELSE replace(regexp_replace(field, '"((?:[^"]++|"")*+)"', '$1'), '""', '"')
                END),
            NULL)""",
    )
