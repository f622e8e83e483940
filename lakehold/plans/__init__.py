"""Jobs that take a session and a data folder and return a DataFrame, with reference SQL."""
