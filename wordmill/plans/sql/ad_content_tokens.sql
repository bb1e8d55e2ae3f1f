WITH {ads}
SELECT id, word FROM ctok
