"""Sources and sinks: input tables, landing-folder streams and table writers."""
