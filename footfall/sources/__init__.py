"""Sources and sinks: table readers, file streams, and the JSON codecs of the two topics."""
