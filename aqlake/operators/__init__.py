"""DataFrame -> DataFrame operators: silver cleaning, audit, history, marts, run logs."""
