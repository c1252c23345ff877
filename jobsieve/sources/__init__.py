"""I/O for the table store, page captures, review sheets and scratch space."""
