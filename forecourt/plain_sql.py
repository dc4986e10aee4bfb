"""What jobs return, stated as plain DuckDB SQL over the input tables.

The statements lie in the `sql` folder beside a job's module, under the job's name. They ignore
scale and take the most direct route, which makes them an independent check of the Spark code. A
statement can use another as a subquery by writing `{{its_name}}`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def plain_sql(job: Callable) -> str | None:
    """The statement for `job` with its default parameters, or None if it has none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    folder = files(package) / "sql"

    def statement(name: str) -> str:
        text = (folder / f"{name}.sql").read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda use: f"(\n{statement(use[1])})", text)

    return (
        statement(job.__name__) if (folder / f"{job.__name__}.sql").is_file() else None
    )
