"""Reading tables under declared schemas and writing results."""

from tillroll.sources.schemas import SCHEMAS, schema_of
from tillroll.sources.tables import Tables, read_table, table_path
from tillroll.sources.sinks import output_root, read_written, write_table, scratch_root

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table", "table_path",
           "output_root", "read_written", "write_table", "scratch_root"]
