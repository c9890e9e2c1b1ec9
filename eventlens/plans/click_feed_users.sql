-- The user of every delivered click.
SELECT click_id, "user" FROM click_events
