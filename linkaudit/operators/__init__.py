"""DataFrame -> DataFrame operators of the speed-test pipeline."""
