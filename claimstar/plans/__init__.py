"""Load plans that compose operators into the steps that build and maintain the warehouse."""
