"""Jobs and reports over a table folder, one function per job."""
