"""Sources and sinks: landing-folder readers, feed snapshots and catalog tables."""
