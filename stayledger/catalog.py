"""Registry of queries by name. A query is a public function in a ``queries`` module taking ``(spark, source_dir)``."""

import inspect

from stayledger.analysis import queries as analysis
from stayledger.ingest import queries as ingest
from stayledger.learning import queries as learning
from stayledger.models import queries as models
from stayledger.plans import queries as plans
from stayledger.quality import queries as quality

QUERIES = {
    name: function
    for module in (ingest, models, quality, analysis, learning, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
