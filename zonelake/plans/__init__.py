"""Named queries and end-to-end jobs. Each query takes a session and the folder
holding the stored input tables, and returns a DataFrame."""
