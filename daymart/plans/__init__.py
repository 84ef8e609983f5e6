"""Complete jobs over the input tables, one function per query, each taking a session and
the folder of input tables and returning a DataFrame."""
