"""Sources and sinks: table folders, the landing zone and the JDBC source."""
