"""Column expressions that parse raw CSV text into records and fields.

Spark's CSV reader applies one schema to all files and does not expose a record's field count. Each
staged file has its own header and must be validated record by record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_extract_all

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_BODY}(?:"[^,\r\n]*+)?|[^,\r\n]*+)'
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

# Captures the quoted content and any trailing text after the closing quote.
_QUOTED_FIELD = rf'(?s)"({_QUOTED_BODY})"?(.*)'


def split_csv_records(text: str) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping blank lines."""
    return regexp_extract_all(text, lit(RECORD), 0)


def parse_csv_fields(record_expr: str) -> Column:
    """Parse the CSV record given by a SQL expression into an array of unquoted values."""
    return expr(f"""
        transform(regexp_extract_all(',' || {record_expr}, r',({_FIELD})'), field -> IF(
            startswith(field, '"'),
            replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"')
                || regexp_extract(field, r'{_QUOTED_FIELD}', 2),
            field
        ))
        """)


def ends_inside_quotes(record: str) -> Column:
    """Check whether a record is truncated inside a quoted field."""
    return col(record).rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_BODY}\z')
