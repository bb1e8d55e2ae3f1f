WITH {ads}
SELECT atok.id, atok.word, stop.word AS stop_word FROM atok LEFT JOIN stop ON atok.word = stop.word
