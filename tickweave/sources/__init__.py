"""Landing-zone readers (batch and streaming) and sinks."""

from tickweave.sources.tables import read_table, read_landing, stream_table, SCHEMAS
from tickweave.sources.sinks import write_table
