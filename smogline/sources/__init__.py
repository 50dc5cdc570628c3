"""Sources and sinks: table loaders, catalogues, readings, feed pages, CSV exports."""
